"""Mergeable summary statistics for rollups to coarser groups and incremental daily updates.

The summary of a measure is its count, sum, sum of squared deviations, minimum and maximum.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import expr

_SUMMARISE_SQL = {
    "n": "count({m})",
    "sum": "sum({m})",
    "m2": "var_pop({m}) * count({m})",
    "low": "min({m})",
    "high": "max({m})",
}
_MERGE_SQL = {
    "n": "sum({m}_n) {over}",
    "sum": "sum({m}_sum) {over}",
    "m2": """sum({m}_m2) {over} + greatest(
        0, sum(try_divide({m}_sum * {m}_sum, {m}_n)) {over}
            - try_divide(sum({m}_sum) {over} * sum({m}_sum) {over}, sum({m}_n) {over}))""",
    "low": "min({m}_low) {over}",
    "high": "max({m}_high) {over}",
}
_FROM_STATISTICS_SQL = {
    "n": "cnt",
    "sum": "mean * cnt",
    "m2": "zeroifnull(std * std * (cnt - 1))",
    "low": "min",
    "high": "max",
}
_STATISTICS_SQL = {
    "cnt": "{m}_n",
    "mean": "try_divide({m}_sum, {m}_n)",
    "min": "{m}_low",
    "max": "{m}_high",
    # Return exactly zero for constant groups, ignoring floating-point error in the sums.
    "sst": "if({m}_low = {m}_high, 0, {m}_m2)",
    "std": "if({m}_n < 2, NULL, if({m}_low = {m}_high, 0, sqrt({m}_m2 / ({m}_n - 1))))",
}


@dataclass(frozen=True)
class Moments:
    """Expression builder for the five summary columns of the column named by ``measure``."""

    measure: str

    def summarise(self) -> list[Column]:
        """Return aggregates that summarise a group's values, ignoring nulls."""
        return self._columns(_SUMMARISE_SQL)

    def merge(self) -> list[Column]:
        """Return aggregates that merge a group of summaries into one."""
        return self._columns(_MERGE_SQL)

    def from_statistics(self) -> list[Column]:
        """Rebuild the summary from columns ``cnt``, ``mean``, ``std``, ``min`` and ``max``."""
        return self._columns(_FROM_STATISTICS_SQL)

    def merge_within(self, keys: list[str], into: Moments) -> list[Column]:
        """Return window expressions that merge the summaries, partitioned by ``keys``."""
        return self._columns(_MERGE_SQL, f"OVER (PARTITION BY {', '.join(keys)})", into)

    def formula(self, name: str) -> str:
        """Return the SQL for ``cnt``, ``mean``, ``min``, ``max``, the sample ``std`` or ``sst``.

        ``sst`` is the sum of squared deviations from the mean.
        """
        return _STATISTICS_SQL[name].format(m=self.measure)

    def statistic(self, name: str) -> Column:
        """Return the named ``formula`` as a column."""
        return expr(self.formula(name))

    def statistics(self, prefix: str, *names: str) -> list[Column]:
        """Return the named statistics as columns aliased ``<prefix>_<name>``."""
        return [self.statistic(name).alias(f"{prefix}_{name}") for name in names]

    def squared_errors(self, forecast: Column) -> Column:
        """Return the sum of squared errors of a constant forecast for the summarised values."""
        bias = self.statistic("mean") - forecast
        return self.statistic("sst") + self.statistic("cnt") * bias * bias

    def _columns(
        self,
        templates: dict[str, str],
        over_clause: str = "",
        into: Moments | None = None,
    ) -> list[Column]:
        prefix = (into or self).measure
        return [
            expr(
                f"{template.format(m=self.measure, over=over_clause)} AS {prefix}_{suffix}"
            )
            for suffix, template in templates.items()
        ]
