"""Secret scanning by corpus-wide ownership frequency.

Regex patterns find candidate secrets. Distinct repositories and owners are then counted per candidate hash across
the corpus: a value shared by many owners is a copied example, while a random-looking value with a single owner
is probably a live credential. Raw values are never stored, shuffled or returned.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    count,
    flatten,
    length,
    lit,
    posexplode_outer,
    regexp_extract_all,
    sha2,
    size,
    sort_array,
    split,
    struct,
    transform,
    unhex,
    when,
)

from lendwatch.llm.documents import unique_row_id, text_or_empty
from lendwatch.operators.lookup import skew_safe_join
from lendwatch.sources.scratch import materialize


@dataclass(frozen=True)
class SecretRule:
    """A regex rule whose ``group`` captures the candidate secret and must end where the match ends.

    Candidates shorter than ``min_length`` are discarded. Candidates from a ``tentative`` rule are reported only
    if they are classified as live and no earlier span covers them. A finding spans only the candidate or, with
    ``whole_match``, the full match including any prefix, such as a key name.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1
    tentative: bool = False
    whole_match: bool = False


_ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
_TOKEN_CHAR_PATTERN = "[A-Za-z0-9_+-]"

BASE_RULES = (
    SecretRule("assign", _ASSIGNMENT_PATTERN, group=2, min_length=6),
    SecretRule("access", r"AKIA[A-Z0-9]{16,}"),
    SecretRule("hex", r"[0-9a-f]{24,}"),
)
RULES = (
    *BASE_RULES,
    SecretRule(
        "vendor",
        rf"(?:gh[pousr]_|glpat-|xox[abps]-|[sr]k_live_|AIza){_TOKEN_CHAR_PATTERN}{{16,}}",
        tentative=True,
    ),
    SecretRule(
        "url", r"://[^\s:/@]++:([^\s/@]++)(?=@)", group=1, min_length=6, tentative=True
    ),
    SecretRule("opaque", rf"{_TOKEN_CHAR_PATTERN}{{24,}}", tentative=True),
)

# Common placeholders used instead of real credentials.
_PLACEHOLDER_PATTERN = (
    r"(?i)example|sample|dummy|changeme|placeholder|redacted|your[_-]|xxxx|123456"
)
_FINDINGS_SCHEMA = "array<struct<start:bigint,end:bigint,kind:string,verdict:string,owners:bigint,repositories:bigint>>"


def scan_secrets(
    docs: DataFrame,
    *,
    rules: Sequence[SecretRule] = RULES,
    example_owners: int = 3,
    example_repositories: int = 10,
    id_col: str = "doc_id",
    text_col: str = "text",
    repository_col: str = "repository",
    owner_col: str = "owner",
) -> DataFrame:
    """Return each row's id and the ``findings`` in its full text, ordered by start offset and then by rule.

    A finding has ``start`` and ``end`` (zero-based code point offsets, end exclusive), ``kind``, the counts of
    ``owners`` and ``repositories`` that share the value, and a ``verdict``:

    * ``example``: shared by at least ``example_owners`` owners, or by multiple owners across at least
      ``example_repositories`` repositories;
    * ``live``: not an example, and mixes letters and digits like a generated value;
    * ``placeholder``: everything else.

    Null and empty texts have no findings. Null owners count as one owner, and an owner's null repositories as
    one repository. Duplicate rows get the same findings and do not inflate the counts. Empty input returns an
    empty DataFrame. Other columns are ignored, regardless of their names.
    """
    matches = materialize(
        _find_matches(docs, rules, id_col, text_col, repository_col, owner_col)
    )
    cumulative_window = (
        Window.partitionBy("row", "rule")
        .orderBy("place")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    candidates = matches.filter(col("rule").isNotNull())
    classified_df = (
        skew_safe_join(
            candidates,
            _count_owners_and_repositories(candidates.filter("long_enough")),
            ["digest"],
            spread_by=["row"],
        )
        .repartition("row")
        .withColumn("end", F.sum("advance").over(cumulative_window))
        .withColumn("start", col("end") - col("length"))
        .withColumn(
            "verdict", _classify_candidate(example_owners, example_repositories)
        )
    )
    unmatched_df = matches.filter(col("rule").isNull()).select(
        "id", array().cast(_FINDINGS_SCHEMA).alias("findings")
    )
    return (
        _aggregate_findings(classified_df, rules)
        .unionByName(unmatched_df)
        .withColumnRenamed("id", id_col)
    )


def _find_matches(
    docs: DataFrame,
    rules: Sequence[SecretRule],
    id_col: str,
    text_col: str,
    repository_col: str,
    owner_col: str,
) -> DataFrame:
    """Return one row per match, in text order per rule. Unmatched documents get one row with null match fields."""
    texts = docs.select(
        unique_row_id(),
        col(id_col).alias("id"),
        col(repository_col).alias("repository"),
        col(owner_col).alias("owner"),
        text_or_empty(text_col).alias("text"),
    )
    extracted_df = texts.withColumn(
        "found", array(*(regexp_extract_all("text", lit(r.pattern), 0) for r in rules))
    )
    match_structs = flatten(
        array(
            *(
                _extract_rule_matches(rule, rule_index)
                for rule_index, rule in enumerate(rules)
            )
        )
    )
    doc_cols = ["row", "id", "repository", "owner"]
    return extracted_df.select(
        *doc_cols, posexplode_outer(match_structs).alias("place", "match")
    ).select(*doc_cols, "place", "match.*")


def _extract_rule_matches(rule: SecretRule, rule_index: int) -> Column:
    """Return a rule's matches as structs. ``advance`` is the distance from the previous match's end to this one's."""
    matches = col("found")[rule_index]
    zipped_matches = arrays_zip(
        matches.alias("whole"),
        regexp_extract_all("text", lit(rule.pattern), rule.group).alias("value"),
        F.slice(split("text", rule.pattern), 1, size(matches)).alias("gap"),
    )

    def build_match_struct(match: Column) -> Column:
        value = match["value"]
        looks_generated = value.rlike("[0-9]") & value.rlike("[A-Za-z]") | value.rlike(
            "^AKIA"
        )
        return struct(
            lit(rule_index).alias("rule"),
            (length(match["gap"]) + length(match["whole"])).alias("advance"),
            length(match["whole"] if rule.whole_match else value).alias("length"),
            (length(value) >= rule.min_length).alias("long_enough"),
            (looks_generated & ~value.rlike(_PLACEHOLDER_PATTERN)).alias("looks_live"),
            unhex(sha2(value, 256)).alias("digest"),
        )

    return when(
        size(matches) > 0, transform(zipped_matches, build_match_struct)
    ).otherwise(array())


def _count_owners_and_repositories(candidates: DataFrame) -> DataFrame:
    """Count distinct owners and repositories per digest, aggregating in stages to avoid skew from hot keys."""
    owner_counts = (
        candidates.select("digest", "owner", "repository")
        .distinct()
        .groupBy("digest", "owner")
        .count()
    )
    return owner_counts.groupBy("digest").agg(
        count("*").alias("owners"), F.sum("count").alias("repositories")
    )


def _classify_candidate(example_owners: int, example_repositories: int) -> Column:
    owners = col("owners")
    repositories = col("repositories")
    is_example = (owners >= example_owners) | (
        (owners > 1) & (repositories >= example_repositories)
    )
    return (
        when(is_example, "example")
        .when(col("looks_live"), "live")
        .otherwise("placeholder")
    )


def _aggregate_findings(
    classified_df: DataFrame, rules: Sequence[SecretRule]
) -> DataFrame:
    is_tentative = lit([rule.tentative for rule in rules])[col("rule")]
    is_eligible = col("long_enough") & (~is_tentative | (col("verdict") == "live"))
    preceding_window = (
        Window.partitionBy("row")
        .orderBy("start", "rule")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    max_preceding_end = coalesce(
        F.max(when(is_eligible, col("end"))).over(preceding_window), lit(0)
    )
    kind = lit([rule.kind for rule in rules])[col("rule")]
    finding = struct(
        "start", "end", kind.alias("kind"), "verdict", "owners", "repositories"
    )
    sortable_finding = when(
        col("reported"), struct("start", "rule", finding.alias("finding"))
    )
    return (
        classified_df.withColumn(
            "reported", is_eligible & (~is_tentative | (col("end") > max_preceding_end))
        )
        .groupBy("row", "id")
        .agg(sort_array(collect_list(sortable_finding))["finding"].alias("findings"))
        .drop("row")
    )
