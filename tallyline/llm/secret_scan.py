"""Detect credentials and classify them as live or examples by how many repositories and owners share each value.

A value shared by many owners across many repositories was copied from documentation. A random-looking value with few
owners is probably real. Values are hashed before they leave the scan. Only Spark SQL functions are used.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyline.llm.corpus import deduplicate_by_id
from tallyline.operators.lookup import Lookup
from tallyline.scratch import Scratch


@dataclass(frozen=True)
class SecretRule:
    """A regex rule that detects one kind of secret.

    Candidates are the leftmost non-overlapping matches of `pattern` whose value has at least `min_length` characters.
    The value is capture group `value_group`, which must end the match. Candidates from base rules are always
    reported; the other rules also match harmless text, so their candidates are reported only when classified as live.
    """

    name: str
    pattern: str
    value_group: int = 0
    min_length: int = 1
    is_base: bool = False


# Credential patterns: assignments, cloud access keys, long hex strings, vendor-prefixed tokens,
# passwords in URLs, private key blocks, and long mixed-case alphanumeric tokens.
SECRET_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        value_group=2,
        min_length=8,
        is_base=True,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{12,}", is_base=True),
    SecretRule("hex", r"[0-9a-f]{32,}", is_base=True),
    SecretRule(
        "vendor",
        r"(?<![\w-])(?:gh[pousr]_|github_pat_|glpat-|xox[abprs]-|[sr]k_live_|sk-|AIza)[\w-]{20,}",
    ),
    SecretRule(
        "url", r"://[^\s:/@]{1,128}:([^\s/@]+)(?=@)", value_group=1, min_length=6
    ),
    SecretRule(
        "private_key",
        r"PRIVATE KEY-----\s+([A-Za-z0-9+/=][A-Za-z0-9+/=\s]{62,}[A-Za-z0-9+/=])",
        value_group=1,
    ),
    SecretRule(
        "opaque",
        r"(?<![A-Za-z0-9])(?=[A-Za-z0-9]{32})(?=[A-Za-z]*+[0-9])(?=[A-Z0-9]*+[a-z])(?=[a-z0-9]*+[A-Z])[A-Za-z0-9]+",
    ),
)
# Words commonly used in place of a real secret.
_PLACEHOLDER_PATTERN = (
    r"(?i)example|placeholder|changeme|redacted|dummy|your[_-]|xxxxxx"
)
_MIN_DISTINCT_CHARACTERS = 4


def scan_secrets(
    docs: DataFrame,
    owner_col: str = "source",
    repo_col: str | None = None,
    min_owners: int = 3,
    min_repos: int = 5,
) -> DataFrame:
    """Return one row per document with `doc_id` and its `findings`, sorted by start and then by `SECRET_RULES` order.

    Each finding has `kind`, `is_base`, `start`, `value_start` and `end` (0-based code point offsets, end exclusive),
    the `n_repositories` and `n_owners` that share its value across all of `docs`, and a `status`:

    - `example`: the value is shared by at least `min_owners` owners and at least `min_repos` repositories;
    - `placeholder`: otherwise, if it contains a word such as "changeme" or has very few distinct characters;
    - `live`: everything else.

    Without `repo_col`, each distinct text counts as one repository, so mirrors of a leak do not cause it to be
    classified as an example. Null counts as a single owner or repository, and a null text has no findings.
    Rows with a null `doc_id` are dropped, rows sharing a `doc_id` are deduplicated by keeping the maximum text,
    and other columns are ignored.
    """
    repo_hash = F.xxhash64(owner_col, repo_col) if repo_col else F.xxhash64("text")
    keyed_docs = docs.select(
        "doc_id",
        "text",
        F.xxhash64(owner_col).alias("owner"),
        repo_hash.alias("repository"),
    )
    unique_docs = deduplicate_by_id(keyed_docs, "text", "owner", "repository")
    with Scratch(docs.sparkSession) as scratch:
        candidates = scratch.store(_extract_candidates(unique_docs))
        value_counts = candidates.groupBy("value_hash").agg(
            F.count_distinct("repository").alias("n_repositories"),
            F.count_distinct("owner").alias("n_owners"),
        )
        is_widespread = (F.col("n_owners") >= min_owners) & (
            F.col("n_repositories") >= min_repos
        )
        status = (
            F.when(is_widespread, "example")
            .when(F.col("looks_live"), "live")
            .otherwise("placeholder")
        )
        classified = candidates.join(
            scratch.store(value_counts), "value_hash"
        ).withColumn("status", status)
        finding = F.struct(
            "start",
            "kind_order",
            "kind",
            "is_base",
            "value_start",
            "end",
            "n_repositories",
            "n_owners",
            "status",
        )
        sorted_findings = F.transform(
            F.sort_array(F.collect_list(finding)), lambda x: x.dropFields("kind_order")
        )
        reported = (
            classified.filter("is_base OR status = 'live'")
            .groupBy("doc_id")
            .agg(sorted_findings.alias("findings"))
        )
        doc_findings = unique_docs.select("doc_id").join(
            scratch.keep(reported), "doc_id", "left"
        )
    return doc_findings.withColumn("findings", F.coalesce("findings", F.array()))


def redact_secrets(
    docs: DataFrame, scan_results: DataFrame, replacement: str = "[SECRET]"
) -> DataFrame:
    """Redact the live secrets found by `scan_secrets` from `text`. Overlapping values get a single replacement.

    `docs` must be the scanned documents, with one text per `doc_id`. All rows and columns are preserved, and texts
    without live findings, including null texts, are unchanged.
    """
    plan_col = "_" * (1 + max(map(len, docs.columns)))
    live_findings = scan_results.select("doc_id", F.inline("findings")).filter(
        "status = 'live'"
    )
    preceding_window = (
        Window.partitionBy("doc_id")
        .orderBy("value_start", "end")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    with_prev_end = live_findings.withColumn(
        "reach", F.max("end").over(preceding_window)
    )
    # A value that starts after all earlier values have ended marks the end of an unredacted segment.
    segment = F.struct(
        F.zeroifnull("reach").alias("first"), F.col("value_start").alias("end")
    )
    segments = F.collect_list(
        F.when(F.expr("reach IS NULL OR value_start > reach"), segment)
    )
    redaction_plan = with_prev_end.groupBy("doc_id").agg(
        F.struct(
            F.sort_array(segments).alias("stretches"), F.max("end").alias("rest")
        ).alias(plan_col)
    )
    text = F.col("text")
    substrings = F.transform(
        F.col(plan_col).stretches,
        lambda span: text.substr(span["first"] + 1, span["end"] - span["first"]),
    )
    redacted = F.array_join(
        F.array_append(
            substrings, text.substr(F.col(plan_col).rest + 1, F.length(text))
        ),
        replacement,
    )
    docs_with_plan = Lookup(redaction_plan, ["doc_id"]).join_to(docs, "left")
    return docs_with_plan.withColumn(
        "text", F.when(F.col(plan_col).isNull(), text).otherwise(redacted)
    ).drop(plan_col)


def _find_matches(rule: SecretRule, rule_index: int) -> Column:
    """Return all matches of a rule. `advance` is the number of characters from the previous match's end to this one's."""
    pattern = F.lit(rule.pattern)
    # Splitting yields one more gap than there are matches, so the last zipped entry has a null value.
    return F.when(
        F.col("text").rlike(rule.pattern),
        F.transform(
            F.arrays_zip(
                F.split("text", rule.pattern).alias("gap"),
                F.regexp_extract_all("text", pattern, 0).alias("whole"),
                F.regexp_extract_all("text", pattern, rule.value_group).alias("value"),
            ),
            lambda match: F.struct(
                F.lit(rule_index).alias("kind_order"),
                (F.length(match.gap) + F.length(match.whole)).alias("advance"),
                F.length(match.whole).alias("length"),
                match.value.alias("value"),
            ),
        ),
    ).otherwise(F.array())


def _extract_candidates(docs: DataFrame) -> DataFrame:
    """Return one row per candidate with its offsets, its value hash and whether the value looks like a real secret."""

    def get_rule_attribute(attribute: str) -> Column:
        return F.lit([getattr(rule, attribute) for rule in SECRET_RULES])[
            F.col("kind_order")
        ]

    matches = F.concat(
        *(
            _find_matches(rule, rule_index)
            for rule_index, rule in enumerate(SECRET_RULES)
        )
    )
    exploded = docs.select(
        "doc_id", "owner", "repository", F.posexplode(matches).alias("number", "match")
    )
    value = F.col("match.value")
    has_enough_distinct_chars = (
        F.size(F.array_distinct(F.split(value, ""))) >= _MIN_DISTINCT_CHARACTERS
    )
    hashed = exploded.filter(value.isNotNull()).select(
        "doc_id",
        "owner",
        "repository",
        "number",
        "match.kind_order",
        "match.advance",
        "match.length",
        F.length(value).alias("value_length"),
        F.unhex(F.sha2(value, 256)).alias("value_hash"),
        (has_enough_distinct_chars & ~value.rlike(_PLACEHOLDER_PATTERN)).alias(
            "looks_live"
        ),
    )
    cumulative_window = (
        Window.partitionBy("doc_id", "kind_order")
        .orderBy("number")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    with_offsets = hashed.withColumn(
        "end", F.sum("advance").over(cumulative_window).cast("int")
    )
    return with_offsets.filter(
        F.col("value_length") >= get_rule_attribute("min_length")
    ).select(
        "doc_id",
        "owner",
        "repository",
        "kind_order",
        get_rule_attribute("name").alias("kind"),
        get_rule_attribute("is_base").alias("is_base"),
        (F.col("end") - F.col("length")).alias("start"),
        (F.col("end") - F.col("value_length")).alias("value_start"),
        "end",
        "value_hash",
        "looks_live",
    )
