"""Incremental secret scanning across every version of every file.

Texts are content-addressed by their SHA-256 hash (``blob``). A result store records the findings
of each rule version for each blob, including empty results. A scan evaluates only the
(blob, rule version) pairs missing from the store, then joins the findings back to all rows with
that blob. The store holds offsets only, never the secrets. Everything runs in Spark SQL.

Null text is treated as empty and has no findings. Each input row yields exactly one output row, so
duplicates are preserved, and other columns may hold any values. Empty input gives an empty result.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Sequence
from dataclasses import astuple, dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_except,
    array_join,
    array_sort,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    decode,
    encode,
    explode,
    flatten,
    lit,
    regexp_extract_all,
    sequence,
    sha2,
    size,
    split,
    struct,
    substring,
    to_json,
    transform,
    unhex,
    when,
    xxhash64,
    zip_with,
)

from panelcast.llm.columns import bind_once, text_or_empty, prefix_sums
from panelcast.llm.skew import broadcast_if_small, first_per_key, salted_join
from panelcast.sources.scratch import materialize
from panelcast.sources.tables import create_literal_table
from panelcast.sources.versions import find_latest_version, new_version, version_path

_SPANS_TYPE = "array<struct<start: int, end: int, kind: string>>"
_LEDGER_SCHEMA = f"blob binary, rule_version string, spans {_SPANS_TYPE}"


@dataclass(frozen=True)
class SecretRule:
    """A detection rule that reports ``group`` of each leftmost, non-overlapping Java regex match.

    The capture group must end where the match ends. A match whose group is shorter than
    ``min_length`` is dropped, but still consumes its text. With ``whole_match``, a finding covers
    the entire match, and the group is only used for the length check.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1
    whole_match: bool = False

    @property
    def version(self) -> str:
        """A hash of the rule's fields, which changes whenever the rule does."""
        return hashlib.sha256(json.dumps(astuple(self)).encode()).hexdigest()[:16]

    def spans(self, text: Column) -> Column:
        """Return the rule's findings in a text as end-exclusive code point offsets."""

        def get_match_lengths(group: int) -> Column:
            matches = regexp_extract_all(text, lit(self.pattern), group)
            return transform(matches, lambda match: F.length(match))

        def build_span(end: Column, length: Column) -> Column:
            start = (end - length).alias("start")
            return struct(start, end.alias("end"), lit(self.kind).alias("kind"))

        # The trailing gap has no match to zip with, so its span is null and gets filtered out.
        gaps = split(text, self.pattern)
        ends = prefix_sums(
            zip_with(
                gaps,
                get_match_lengths(0),
                lambda gap, match_len: F.length(gap) + match_len,
            )
        )
        span_lengths = get_match_lengths(self.group)
        if self.whole_match:
            span_lengths = zip_with(
                span_lengths,
                get_match_lengths(0),
                lambda group_len, match_len: when(
                    group_len >= self.min_length, match_len
                ),
            )
        candidates = zip_with(ends, span_lengths, build_span)
        valid_spans = F.filter(
            candidates, lambda span: span.end - span.start >= self.min_length
        )
        return when(text.rlike(self.pattern), valid_spans).otherwise(_empty_spans())


# Credential assignments, cloud access key ids and long hexadecimal strings.
BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        group=2,
        min_length=6,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{16,}"),
    SecretRule("hex", r"[0-9a-f]{24,}"),
)

# The base rules, plus credentials with a published format.
DEFAULT_RULES = (
    *BASE_RULES,
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[A-Za-z0-9+/=\s]*+-----END [A-Z ]{1,32}-----",
    ),
    SecretRule("web_token", r"eyJ(?<![\w-]eyJ)[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}"),
    SecretRule(
        "prefixed_token", r"(?:gh[pousr]_|xox[abprs]-|sk_live_)[A-Za-z0-9-]{20,}"
    ),
    SecretRule("bearer", r"Bearer\x20+([A-Za-z0-9+/_.~=-]{20,})", group=1),
    SecretRule("url_password", r"://[^\s:/@]++:([^\s/@]++)(?=@)", group=1),
)

# Redaction masks only the value of an assignment, whereas reports also include the key name.
REPORT_RULES = tuple(
    replace(rule, whole_match=rule.kind == "assign") for rule in DEFAULT_RULES
)


class ScanResultStore:
    """An append-only store of scan results, with one segment per scan.

    A segment is visible only once committed, so an interrupted scan can safely be rerun.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        rules: Sequence[SecretRule] = DEFAULT_RULES,
    ):
        self.spark = spark
        self.folder = folder
        self.rules = {rule.version: rule for rule in rules}

    def entries(self) -> DataFrame:
        """Return ``(blob, rule_version, spans)`` for every pair that has been scanned."""
        paths = [
            f"{version_path(self.folder, segment_id)}/entries"
            for segment_id in self._segments()
        ]
        if not paths:
            return create_literal_table(self.spark, [], _LEDGER_SCHEMA)
        return self.spark.read.schema(_LEDGER_SCHEMA).parquet(*paths)

    def scan(self, versions_df: DataFrame) -> DataFrame:
        """Add a ``spans`` column with the findings in each row's ``text``, sorted by start offset.

        An existing ``spans`` column is replaced.
        """
        text = text_or_empty("text")
        blob = unhex(sha2(text, 256)).alias("blob")
        blobs_df = materialize(
            versions_df.groupBy(blob).agg(count("*").alias("n_rows")), "blobs"
        )
        self._scan_unseen(versions_df.select(blob, text.alias("text")), blobs_df)

        findings_df = (
            self._current_entries()
            .filter(size("spans") > 0)
            .groupBy("blob")
            .agg(array_sort(flatten(collect_list("spans"))).alias("spans"))
        )
        # A blob without findings is only needed in the lookup if its duplicates may need salting.
        lookup_df = blobs_df.join(findings_df, "blob", "left").filter(
            "spans IS NOT NULL OR n_rows > 1"
        )
        input_df = versions_df.drop("spans")
        salt_key = to_json(
            struct(
                *(input_df[f"`{name}`"] for name in input_df.columns if name != "text")
            )
        )
        keyed_df = input_df.select(
            struct("*").alias("row"), blob, xxhash64(salt_key).alias("path")
        )
        joined_df = salted_join(
            keyed_df, materialize(lookup_df, "findings"), "blob", "path", "left"
        )
        return joined_df.select(
            "row.*", coalesce("spans", _empty_spans()).alias("spans")
        )

    def compact(self) -> None:
        """Merge all segments into one, keeping only the entries for this store's rules.

        Other rule versions must be rescanned if they are reintroduced. No files are deleted.
        """
        entries_df = self._current_entries()
        with new_version(self.spark, self.folder) as segment:
            entries_df.write.parquet(f"{segment.path}/entries")
            segment.manifest["segments"] = [segment.number]

    def _scan_unseen(self, texts_df: DataFrame, blobs_df: DataFrame) -> None:
        segments = self._segments()
        rule_versions = lit(list(self.rules))
        if segments:
            scanned_df = self._current_entries().groupBy("blob")
            scanned_df = scanned_df.agg(collect_list("rule_version").alias("seen"))
            missing_versions = coalesce(
                array_except(rule_versions, "seen"), rule_versions
            ).alias("unseen")
            pending_df = blobs_df.join(scanned_df, "blob", "left").select(
                "blob", missing_versions
            )
            pending_df = materialize(
                pending_df.filter(size("unseen") > 0), "unseen-blobs"
            )
            if pending_df.isEmpty():
                return
            texts_df = texts_df.join(broadcast_if_small(pending_df), "blob")
        else:
            texts_df = texts_df.withColumn("unseen", rule_versions)

        spans = coalesce(
            *(
                when(col("rule_version") == version, rule.spans(col("text")))
                for version, rule in self.rules.items()
            )
        )
        pairs_df = first_per_key(texts_df, "blob").withColumn(
            "rule_version", explode("unseen")
        )
        with new_version(self.spark, self.folder) as segment:
            entries_df = pairs_df.select("blob", "rule_version", spans.alias("spans"))
            entries_df.write.parquet(f"{segment.path}/entries")
            segment.manifest["segments"] = [*segments, segment.number]

    def _current_entries(self) -> DataFrame:
        return self.entries().filter(col("rule_version").isin(*self.rules))

    def _segments(self) -> list[int]:
        latest = find_latest_version(self.spark, self.folder)
        return latest.manifest["segments"] if latest else []


def redact(text: Column, spans: Column, mask: str = "[SECRET]") -> Column:
    """Replace each run of overlapping spans with a single mask. Null text stays null."""

    def build_events(field: str, delta: int) -> Column:
        step = lit(delta).alias("step")
        return transform(spans, lambda span: struct(span[field].alias("at"), step))

    def get_boundaries(events: Column) -> Column:
        # Start events use a step of -1 so that they sort before end events at the same offset.
        merged_bounds = zip_with(
            events,
            prefix_sums(events["step"]),
            lambda event, depth: when(
                (depth == 0) | (depth == event["step"]), event["at"]
            ),
        )
        return concat(
            array(lit(0)), array_compact(merged_bounds), array(F.length(text))
        )

    def extract_unmasked(bounds: Column, utf32: Column) -> Column:
        def decode_slice(i: Column) -> Column:
            raw = substring(utf32, 4 * bounds[i] + 1, 4 * (bounds[i + 1] - bounds[i]))
            return decode(concat(unhex(lit("0000FEFF")), raw), "UTF-32")

        return transform(sequence(lit(0), size(bounds) - 2, lit(2)), decode_slice)

    # UTF-32 is fixed-width, so a slice can be located without scanning all the text before it.
    sorted_events = array_sort(
        concat(build_events("start", -1), build_events("end", 1))
    )
    unmasked_parts = bind_once(
        encode(text, "UTF-32"),
        lambda utf32: bind_once(
            bind_once(sorted_events, get_boundaries),
            lambda bounds: extract_unmasked(bounds, utf32),
        ),
    )
    return when(size(spans) > 0, array_join(unmasked_parts, mask)).otherwise(text)


def _empty_spans() -> Column:
    return array().cast(_SPANS_TYPE)
