"""Track the hours affected by a batch, so incremental jobs know what to read and overwrite."""

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import expr, lit

from ridetide.sources.tables import Table
from ridetide.sources.warehouse import Commit

EPOCH = date(1970, 1, 1)

# Maximum number of contiguous hour ranges expressed as separate predicates for Parquet data
# skipping. Above this limit, only the overall lower and upper bounds are pushed down.
MAX_RANGES = 8


@dataclass(frozen=True)
class Hours:
    """A set of UTC hours since the epoch. Its size is bounded by time span, not data volume."""

    numbers: frozenset[int] = frozenset()

    @classmethod
    def of(cls, rows: DataFrame, time: str = "collected_at") -> "Hours":
        """Collect the distinct hours in the timestamp column ``time`` of ``rows``."""
        distinct_hours = rows.selectExpr(_epoch_hour_sql(time)).distinct()
        return cls(frozenset(hour for (hour,) in distinct_hours.collect()))

    def __bool__(self) -> bool:
        return bool(self.numbers)

    def __or__(self, other: "Hours") -> "Hours":
        return Hours(self.numbers | other.numbers)

    @property
    def days(self) -> list[date]:
        """The distinct UTC dates of these hours, sorted."""
        return sorted({EPOCH + timedelta(days=hour // 24) for hour in self.numbers})

    def shifted(self, offsets: range) -> "Hours":
        """Return the union of these hours shifted by each of the hour ``offsets``."""
        return Hours(
            frozenset(hour + offset for hour in self.numbers for offset in offsets)
        )

    def contain(self, time: str) -> Column:
        """Return a predicate for whether the timestamp column ``time`` falls in these hours."""
        starts = sorted(hour for hour in self.numbers if hour - 1 not in self.numbers)
        ends = sorted(hour + 1 for hour in self.numbers if hour + 1 not in self.numbers)
        if len(starts) > MAX_RANGES:
            # BIGINT literals use a hash set; INT would generate a switch too large to compile.
            hour_literals = ", ".join(f"{hour}L" for hour in self.numbers)
            in_predicate = f"floor(unix_seconds({time}) / 3600) IN ({hour_literals})"
            return expr(f"{_range_sql(time, starts[0], ends[-1])} AND {in_predicate}")
        return expr(
            " OR ".join(_range_sql(time, *span) for span in zip(starts, ends))
            or "false"
        )

    def read(self, commit: Commit, table: Table) -> DataFrame:
        """Read these hours from a date-partitioned table, pruning all other partitions."""
        return commit.read(table, self.days).filter(self.contain(table.dated_by))

    def replace(
        self, commit: Commit, table: Table, rows: DataFrame, only: Column | None = None
    ) -> None:
        """Overwrite these hours of a date-partitioned table with ``rows``.

        If ``only`` is set, just the rows in these hours that match it are replaced. Other rows in
        the affected partitions are preserved, and other partitions are untouched.
        """
        is_replaced = self.contain(table.dated_by) & (
            lit(True) if only is None else only
        )
        unchanged = commit.read(table, self.days).filter(~is_replaced)
        commit.write(table, unchanged.unionByName(table.conform(rows)))
        commit.replace_days(table, self.days)


def append_noting_hours(
    commit: Commit, table: Table, rows: DataFrame, time: str = "collected_at"
) -> Hours:
    """Append ``rows`` to a table, and return the affected hours without a second pass."""
    observation = Observation()
    hours_metric = expr(f"collect_set({_epoch_hour_sql(time)}) AS hours")
    commit.write(table, rows.observe(observation, hours_metric))
    return Hours(
        frozenset(observation.get["hours"] if commit.row_counts[table.name] else ())
    )


def _range_sql(time: str, start_hour: int, end_hour: int) -> str:
    lower_bound, upper_bound = (
        f"timestamp_seconds({hour * 3600})" for hour in (start_hour, end_hour)
    )
    return f"{time} >= {lower_bound} AND {time} < {upper_bound}"


def _epoch_hour_sql(time: str) -> str:
    return f"CAST(floor(unix_seconds({time}) / 3600) AS INT)"
