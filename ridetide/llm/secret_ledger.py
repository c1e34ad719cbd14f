"""Incrementally scan all file versions for secrets, running each rule once per distinct text.

A version's text is a *blob*, identified by its SHA-256. The ledger is an append-only Parquet table
that records which rule versions have scanned each blob and the offsets of their findings. It never
stores the secrets themselves. Each row is self-contained, so an interrupted scan is safe to rerun.
Only DataFrame functions are used.
"""

import hashlib
from collections.abc import Sequence
from dataclasses import astuple, dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_except,
    array_position,
    coalesce,
    col,
    collect_list,
    collect_set,
    element_at,
    expr,
    flatten,
    inline,
    inline_outer,
    length,
    lit,
    posexplode_outer,
    regexp_extract,
    regexp_extract_all,
    regexp_like,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from ridetide.llm.execution import (
    content_digest,
    prefilter_by_keys,
    materialize,
    stored_steps,
    text_or_empty,
    write_table,
)
from ridetide.operators.joins import join_group_aggregates, large
from ridetide.sources.files import Folder

_FINDINGS_TYPE = "array<struct<rule: string, start: long, end: long>>"
_LEDGER_SCHEMA = f"blob binary, rules array<string>, findings {_FINDINGS_TYPE}"


@dataclass(frozen=True)
class Rule:
    """A detection rule that finds leftmost, non-overlapping matches of the Java regex ``pattern``.

    The pattern must not produce empty matches. A match is discarded if its ``secret_group`` is
    shorter than ``min_length`` characters.
    """

    kind: str
    pattern: str
    secret_group: int = 0
    min_length: int = 0

    @property
    def version(self) -> str:
        """A fingerprint of every field that could affect the rule's findings."""
        return f"{self.kind}@{hashlib.sha256(repr(astuple(self)).encode()).hexdigest()[:12]}"


# Assignments to names such as "password", cloud access key IDs, and long hexadecimal strings.
BASE_RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        secret_group=2,
        min_length=12,
    ),
    Rule("access", "AKIA[A-Z0-9]{14,}"),
    Rule("hex", "[0-9a-f]{16,}"),
)

# The base rules plus PEM private key headers, signed JWTs, and passwords embedded in URLs.
DEFAULT_RULES = (
    *BASE_RULES,
    Rule("pem", "-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"),
    Rule("jwt", r"eyJ(?<![\w-]eyJ)[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{16,}"),
    Rule("userinfo", r"://[^\s/:@]++:[^\s/@]++@"),
)


class SecretLedger:
    """A ledger of secret scan results stored in ``folder``, which is created if missing."""

    def __init__(
        self, spark: SparkSession, folder: str, rules: Sequence[Rule] = DEFAULT_RULES
    ):
        self._spark = spark
        self._folder = Folder(spark, folder)
        self._rules = {rule.version: rule for rule in rules}
        if not rules:
            raise ValueError("a scan needs at least one rule")
        self._folder.make("")

    def entries(self) -> DataFrame:
        """Return one row per scan of a ``blob``, with the ``rules`` applied and their findings."""
        return self._spark.read.schema(_LEDGER_SCHEMA).parquet(self._folder.location)

    def scan(self, versions: DataFrame) -> DataFrame:
        """Update the ledger with any unscanned ``text`` and return the findings for each row.

        Other columns identify where a text came from, such as a path and commit, and pass through
        unchanged. ``text`` is replaced by ``blob`` and ``findings``, overwriting any columns with
        those names. Each finding has a kind, a start and an exclusive end in code points; findings
        are sorted by start, then by rule. Null text is treated as empty and has no findings.
        Duplicate rows are preserved, and empty input gives empty output.
        """
        passthrough_names = versions.drop("text", "blob", "findings").columns
        aliases = {f"place_{i}": name for i, name in enumerate(passthrough_names)}
        columns = [
            col(f"`{name.replace('`', '``')}`").alias(alias)
            for alias, name in aliases.items()
        ]
        blob_refs = materialize(
            versions.select(*columns, content_digest().alias("blob"))
        )
        with stored_steps(self._spark) as store:
            pending = store(self._unseen(blob_refs.select("blob").distinct()))
            if not pending.isEmpty():
                self._scan_blobs(versions, pending)
        report = join_group_aggregates(blob_refs, self._findings(), ["blob"], "left")
        findings = coalesce("findings", array())
        return report.select(*aliases, "blob", findings).toDF(
            *passthrough_names, "blob", "findings"
        )

    def _unseen(self, blobs: DataFrame) -> DataFrame:
        """Return the blobs not yet scanned by every current rule, with their pending ``rules``."""
        scanned = (
            self.entries()
            .groupBy("blob")
            .agg(flatten(collect_set("rules")).alias("seen"))
        )
        rules = array_except(lit(list(self._rules)), coalesce("seen", array()))
        pending = blobs.join(large(scanned), "blob", "left").select(
            "blob", rules.alias("rules")
        )
        return pending.filter(size("rules") > 0)

    def _scan_blobs(self, versions: DataFrame, pending: DataFrame) -> None:
        """Scan the pending blobs and append the results to the ledger.

        Texts are shuffled once, after map-side deduplication.
        """
        texts = versions.select(
            content_digest().alias("blob"), text_or_empty().alias("text")
        )
        texts = prefilter_by_keys(texts, pending.select("blob")).dropDuplicates(
            ["blob"]
        )
        segments_by_rule = array_compact(
            array(*map(_match_and_gap_lengths, self._rules.values()))
        )
        segments = (
            texts.join(large(pending), "blob")
            .select("blob", "rules", inline_outer(segments_by_rule))
            .select(
                "blob",
                "rules",
                "rule",
                posexplode_outer("pieces").alias("number", "piece"),
            )
        )
        # A running sum of lengths gives all match offsets in one pass, regardless of match count.
        running_window = Window.partitionBy("blob", "rule").orderBy("number")
        end = F.sum(expr("piece.gap + piece.length")).over(running_window)
        finding = struct(
            "rule", (end - col("piece.length")).alias("start"), end.alias("end")
        )
        matches = segments.withColumn("finding", when(col("piece.passes"), finding))
        entries = matches.groupBy("blob", "rules").agg(
            collect_list("finding").alias("findings")
        )
        write_table(entries, self._folder.location, mode="append")

    def _findings(self) -> DataFrame:
        """Return the current rules' findings per blob, omitting blobs with no findings."""
        kinds = lit([rule.kind for rule in self._rules.values()])
        rank = array_position(lit(list(self._rules)), col("rule")).cast("int")
        matches = (
            self.entries().select("blob", inline("findings")).withColumn("rank", rank)
        )
        findings = transform(
            sort_array(collect_set(struct("start", "rank", "end"))),
            lambda span: struct(
                element_at(kinds, span["rank"]).alias("kind"),
                span["start"].alias("start"),
                span["end"].alias("end"),
            ),
        )
        return (
            matches.filter("rank > 0").groupBy("blob").agg(findings.alias("findings"))
        )


def _match_and_gap_lengths(rule: Rule) -> Column:
    """Return the lengths of each match and its preceding gap if the rule is pending and matches."""
    pattern = lit(rule.pattern)

    def build_segment(gap: Column, match: Column) -> Column:
        group = rule.secret_group
        secret = regexp_extract(match, rule.pattern, group) if group else match
        return struct(
            length(gap).alias("gap"),
            length(match).alias("length"),
            (length(secret) >= rule.min_length).alias("passes"),
        )

    segments = zip_with(
        split("text", pattern), regexp_extract_all("text", pattern, 0), build_segment
    )
    should_extract = array_contains("rules", rule.version) & regexp_like(
        "text", pattern
    )
    return when(
        should_extract,
        struct(lit(rule.version).alias("rule"), segments.alias("pieces")),
    )
