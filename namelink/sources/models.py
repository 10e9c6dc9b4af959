"""Client for using a hosted language model as the naming model."""

import json
import os
import urllib.request
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class ChatModel:
    """A language model behind a chat-completions endpoint.

    The API key is read from the executors' environment, so it never appears in a query plan or a log.
    """

    url: str
    name: str
    key_variable: str = "NAMELINK_MODEL_KEY"
    timeout_seconds: float = 60

    def __call__(self, request: Mapping[str, str]) -> str | None:
        body = {
            "model": self.name,
            "temperature": 0,
            "messages": [{"role": "user", "content": request["request_text"]}],
        }
        headers = {"Content-Type": "application/json"}
        if api_key := os.environ.get(self.key_variable):
            headers["Authorization"] = f"Bearer {api_key}"
        http_request = urllib.request.Request(
            self.url, json.dumps(body).encode(), headers
        )
        with urllib.request.urlopen(
            http_request, timeout=self.timeout_seconds
        ) as response:
            return json.load(response)["choices"][0]["message"]["content"]


def get_configured_model(spark: SparkSession) -> ChatModel:
    """The model that ``spark.namelink.model.url`` and ``.name`` point to. Raises ``ValueError`` unless both are set."""
    url, name = (
        spark.conf.get(f"spark.namelink.model.{setting}", None)
        for setting in ("url", "name")
    )
    if not (url and name):
        raise ValueError(
            "to use a model, set spark.namelink.model.url and spark.namelink.model.name"
        )
    return ChatModel(url, name)
