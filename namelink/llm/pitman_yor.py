"""Gibbs sampling steps for the Pitman-Yor Chinese restaurant process (Teh, ACL 2006).

Predictive probabilities depend on the seating arrangement only through each dish's table count. Given one
auxiliary Gamma variable per restaurant, those counts are conditionally independent. The dishes of even
the largest restaurant can therefore be resampled in parallel, across tasks.
"""

from dataclasses import dataclass

import numpy as np

from namelink.llm import keyed_random


@dataclass(frozen=True)
class PitmanYor:
    """Pitman-Yor prior. A higher ``discount`` or ``strength`` gives more weight to the parent distribution."""

    discount: float
    strength: float

    def __post_init__(self):
        if not (0 < self.discount < 1 and self.strength > 0):
            raise ValueError(
                "the discount must lie between 0 and 1, and the strength be positive"
            )

    def own_share(
        self,
        customer_counts: np.ndarray,
        table_counts: np.ndarray,
        total_customers: np.ndarray,
    ) -> np.ndarray:
        """Return the probability that the next customer joins an existing table serving each dish."""
        return (customer_counts - self.discount * table_counts) / (
            self.strength + total_customers
        )

    def parent_share(
        self, total_tables: np.ndarray, total_customers: np.ndarray
    ) -> np.ndarray:
        """Return the backoff weight: the probability of a new table, whose dish is drawn from the parent."""
        return (self.strength + self.discount * total_tables) / (
            self.strength + total_customers
        )

    def draw_appetites(
        self, total_tables: np.ndarray, random_keys: np.ndarray
    ) -> np.ndarray:
        """Sample each restaurant's auxiliary Gamma variable given its table count, seeded by its random key."""
        return keyed_random.gamma(
            self.strength / self.discount + total_tables, random_keys
        )

    def draw_tables(
        self,
        customer_counts: np.ndarray,
        rates: np.ndarray,
        random_keys: np.ndarray,
        max_exact_count: int | None = None,
    ) -> np.ndarray:
        """Sample each dish's table count. ``rates`` is the auxiliary variable times the dish's parent probability.

        With ``n`` customers, the probability of ``t`` tables is proportional to ``S(n, t) * (discount * rate) ** t``,
        where ``S`` are the generalized Stirling numbers. Computing them is quadratic in ``n``, so customer counts
        above ``max_exact_count``, if given, use a binomial approximation around the saddle point.
        """
        table_counts = np.minimum(customer_counts, 1)
        exact_limit = int(np.clip(customer_counts.max(initial=1), 1, max_exact_count))
        order = np.argsort(
            np.minimum(customer_counts, exact_limit + 1).astype(
                np.min_scalar_type(exact_limit + 1)
            ),
            kind="stable",
        )
        _, *dishes_by_count, approx_dishes = np.split(
            order,
            np.searchsorted(customer_counts[order], np.arange(2, exact_limit + 2)),
        )
        log_stirling = np.zeros(1)
        for count, dishes in enumerate(dishes_by_count, 2):
            log_join_terms = log_stirling + np.log(
                count - 1 - self.discount * np.arange(1, count)
            )
            log_stirling = np.logaddexp(
                np.append(-np.inf, log_stirling), np.append(log_join_terms, -np.inf)
            )
            if len(dishes):
                log_weights = log_stirling[:, None] + np.outer(
                    np.arange(count), np.log(self.discount * rates[dishes])
                )
                cum_weights = np.exp(log_weights - log_weights.max(axis=0)).cumsum(
                    axis=0
                )
                table_counts[dishes] += (
                    cum_weights
                    < keyed_random.uniform(random_keys[dishes]) * cum_weights[-1]
                ).sum(axis=0)
        trials = customer_counts[approx_dishes] - 1
        table_counts[approx_dishes] += keyed_random.binomial(
            trials,
            self._opening_share(trials, rates[approx_dishes]),
            random_keys[approx_dishes],
        )
        return table_counts

    def _opening_share(
        self, customer_counts: np.ndarray, rates: np.ndarray
    ) -> np.ndarray:
        """Approximate the new-table probability for large counts, by bisection on ``log(1 - saddle_point)``."""
        low = np.full(len(customer_counts), -700.0)
        high = np.zeros(len(customer_counts))
        for _ in range(50):
            mid = (low + high) / 2
            below_root = self.discount * rates * -np.expm1(
                mid
            ) > customer_counts * np.exp((1 - self.discount) * mid)
            low = np.where(below_root, mid, low)
            high = np.where(below_root, high, mid)
        return np.minimum(rates * -np.expm1(self.discount * high) / customer_counts, 1)
