"""Maintain the latest verdict for each reviewed record pair."""

from pyspark.sql import DataFrame

from namelink.operators.results import PAIR_KEY
from namelink.operators.review import is_usable, latest_decisions, usable_decisions
from namelink.sources.store import Store

DECISIONS = "decisions"
QUARANTINED_DECISIONS = "quarantined_decisions"
VERDICTS = "verdicts"


def merge_decisions(store: Store, decision_log: DataFrame) -> DataFrame:
    """Upsert a batch of the decision log into ``verdicts``, one row per pair, and return that table.

    Batches may overlap or arrive out of order, because each verdict is recomputed from all stored
    ``decisions`` for its pair. Invalid entries are written to ``quarantined_decisions``.
    """
    store.append_new(
        QUARANTINED_DECISIONS,
        decision_log.filter(~is_usable()).distinct(),
        ["decision_id"],
    )
    decisions = usable_decisions(decision_log)
    store.append_new(DECISIONS, decisions, ["decision_id"])
    affected_decisions = store.read(DECISIONS).join(
        decisions.select(*PAIR_KEY).distinct(), PAIR_KEY, "left_semi"
    )
    return store.upsert(VERDICTS, latest_decisions(affected_decisions), PAIR_KEY)
