"""License detection by sparse TF-IDF cosine similarity to templates, with inheritance from the nearest license file.

Terms are word unigrams and bigrams. IDF is computed over the licenses in the template table, so phrases common to
all notices get a low weight and a file's match does not depend on the rest of the corpus.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    explode,
    get,
    lit,
    log,
    lower,
    max_by,
    min_by,
    regexp_extract_all,
    regexp_replace,
    replace,
    sequence,
    size,
    split,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
)

from lendwatch.llm.documents import unique_row_id, text_or_empty
from lendwatch.llm.license_templates import RESERVED, build_standard_templates
from lendwatch.operators.lookup import skew_safe_join
from lendwatch.sources.scratch import materialize

UNKNOWN_LICENSE = "NOASSERTION"

_LICENSE_FILE_PATTERN = (
    r"(?i)(?:^|/)(?:(?:un)?licen[sc]e|copying)(?:[-_][^/]*|\.(?:txt|md|rst|lesser))?$"
)
_LEGAL_KEYWORD_PATTERN = r"(?i)licen[sc]|copyright|rights reserved|redistribut|permission|public domain|\bcc[ -]?(?:by|0)|gpl"
_SENTENCE_END_PATTERN = r"\n|(?<=[.!?]) +(?=\p{Lu})"
_PARAGRAPH_END_PATTERN = r"\n[^\p{L}\p{N}\n]*+\n"
_WORD_PATTERN = r"\p{L}++|\d++(?:\.\d++)?"
_MIN_TERM_WEIGHT = 0.3
_OOV_TERM_WEIGHT = 1.0


def scan_licenses(
    files: DataFrame,
    templates: DataFrame | None = None,
    *,
    min_similarity: float = 0.6,
    id_col: str = "doc_id",
    text_col: str = "text",
    repository_col: str = "repository",
    path_col: str = "path",
) -> DataFrame:
    """Detect the license of each file.

    Returns each row's id, repository, path, ``license``, ``category``, ``similarity``, ``license_path`` and
    ``origin``. ``templates`` must have ``license``, ``category`` and ``text`` columns.

    The full text is searched for license headers. The passages compared are each sentence and paragraph containing
    a legal keyword, the concatenation of those sentences, and the entire text of a license file. The most similar
    template is selected, with ties broken by name, but any license grant takes precedence over "all rights reserved".

    ``origin`` is ``header`` or ``license_file`` for a direct match, ``inherited`` for a match from the license file
    in the nearest enclosing directory, or ``none`` with a null license. An unmatched license file is reported as
    ``NOASSERTION`` and overrides license files higher in the tree. Null and empty texts have no direct match. Rows
    with a null repository or path neither inherit nor propagate a license. Duplicate rows get the same result, and
    empty input returns an empty report.
    Other columns are ignored regardless of their names.
    """
    templates = (
        build_standard_templates(files.sparkSession) if templates is None else templates
    )
    parsed_files = materialize(
        _with_passages(files, id_col, text_col, repository_col, path_col)
    )
    passages = parsed_files.select("row", explode("passages").alias("text")).withColumn(
        "passage", xxhash64("text")
    )
    passage_matches = _match_templates(
        passages.select("passage", "text").distinct(), templates, min_similarity
    )
    direct_matches = (
        skew_safe_join(
            passages.drop("text"),
            passage_matches,
            ["passage"],
            spread_by=["row"],
            how="inner",
        )
        .groupBy("row")
        .agg(_best_match("match").alias("match"))
    )
    declared_license = struct(
        coalesce("match.license", lit(UNKNOWN_LICENSE)).alias("license"),
        "match.category",
        "match.similarity",
        col("path").alias("license_path"),
    )
    scanned_files = materialize(
        parsed_files.drop("passages")
        .join(direct_matches, "row", "left")
        .withColumn(
            "match",
            when(col("match").isNotNull() | col("is_license_file"), declared_license),
        )
    )
    origin = (
        when(col("is_license_file"), "license_file")
        .when(col("match").isNotNull(), "header")
        .when(col("inherited").isNotNull(), "inherited")
        .otherwise("none")
    )
    return (
        skew_safe_join(
            scanned_files,
            _resolve_inherited_licenses(scanned_files),
            ["repository", "directory"],
            spread_by=["row"],
        )
        .select(
            "id",
            "repository",
            "path",
            coalesce("match", "inherited").alias("found"),
            origin.alias("origin"),
        )
        .select("id", "repository", "path", "found.*", "origin")
        .withColumnsRenamed(
            {"id": id_col, "repository": repository_col, "path": path_col}
        )
    )


def _with_passages(
    files: DataFrame, id_col: str, text_col: str, repository_col: str, path_col: str
) -> DataFrame:
    def extract_legal_passages(separator: str) -> Column:
        return F.filter(
            split("text", separator),
            lambda passage: passage.rlike(_LEGAL_KEYWORD_PATTERN),
        )

    directory_parts = F.filter(
        split(regexp_replace("path", "[^/]*+$", ""), "/"),
        lambda part: ~part.isin("", "."),
    )
    file_level_passages = array(
        array_join("sentences", " "), when(col("is_license_file"), col("text"))
    )
    passages = array_distinct(
        array_compact(
            concat(
                "sentences",
                extract_legal_passages(_PARAGRAPH_END_PATTERN),
                file_level_passages,
            )
        )
    )
    return (
        files.select(
            unique_row_id(),
            col(id_col).alias("id"),
            col(repository_col).alias("repository"),
            col(path_col).cast("string").alias("path"),
            text_or_empty(text_col).alias("text"),
        )
        .withColumns(
            {
                "directory": directory_parts,
                "is_license_file": coalesce(
                    col("path").rlike(_LICENSE_FILE_PATTERN), lit(False)
                ),
                "sentences": when(
                    col("text").rlike(_LEGAL_KEYWORD_PATTERN),
                    extract_legal_passages(_SENTENCE_END_PATTERN),
                ).otherwise(array()),
            }
        )
        .withColumn(
            "passages", when((size("sentences") > 0) | col("is_license_file"), passages)
        )
        .drop("text", "sentences")
    )


def _explode_terms(texts: DataFrame) -> DataFrame:
    """Explode ``text`` into one row per ``term`` occurrence, with the text's total term count in ``terms``."""
    # Normalize spelling and version numbers so that "Licence 2.0" matches "license 2".
    normalized = regexp_replace(
        replace(lower("text"), lit("licenc"), lit("licens")), r"(?<=\d)\.0\b", ""
    )
    bigrams = transform(
        F.slice("words", 2, size("words")),
        lambda word, i: concat_ws(" ", get("words", i), word),
    )
    return (
        texts.withColumn("words", regexp_extract_all(normalized, lit(_WORD_PATTERN), 0))
        .withColumn("terms", 2 * size("words") - 1)
        .withColumn("term", explode(concat("words", bigrams)))
        .drop("text", "words")
    )


def _build_template_vectors(templates: DataFrame) -> DataFrame:
    """Return one row per template and term, with its ``idf`` and L2-normalized TF-IDF weight (``unit_weight``)."""
    valid_templates = (
        templates.select("license", "category", "text")
        .dropna(subset=["license", "text"])
        .distinct()
    )
    license_count = valid_templates.select("license").distinct().count()
    keyed_templates = valid_templates.withColumn(
        "template", xxhash64("license", "category", "text")
    )
    term_counts = (
        _explode_terms(keyed_templates)
        .groupBy("template", "license", "category", "term")
        .count()
    )
    doc_frequency = size(collect_set("license").over(Window.partitionBy("term")))
    weighted = term_counts.withColumn(
        "idf", log(license_count / doc_frequency) + _MIN_TERM_WEIGHT
    ).withColumn("weight", _weight())
    norm = sqrt(F.sum(col("weight") ** 2).over(Window.partitionBy("template")))
    return materialize(
        weighted.withColumn("unit_weight", col("weight") / norm).drop("count", "weight")
    )


def _match_templates(
    passages: DataFrame, templates: DataFrame, min_similarity: float
) -> DataFrame:
    """Return the best template ``match`` for each distinct passage, omitting unmatched passages.

    Only terms in the template vocabulary are shuffled. Each out-of-vocabulary (OOV) occurrence, such as a copyright
    holder's name, contributes a fixed weight to the passage's vector norm. A passage of mostly OOV terms cannot
    reach ``min_similarity`` and is pruned before comparison.
    """
    template_vectors = _build_template_vectors(templates)
    terms = _explode_terms(materialize(passages))
    in_vocab_terms = skew_safe_join(
        terms,
        template_vectors.select("term", "idf").distinct(),
        ["term"],
        spread_by=["passage"],
        how="inner",
    )
    by_passage = Window.partitionBy("passage")
    oov_squared_norm = (
        col("terms") - F.sum("count").over(by_passage)
    ) * _OOV_TERM_WEIGHT**2
    passage_vectors = (
        in_vocab_terms.groupBy("passage", "terms", "term", "idf")
        .count()
        .withColumn("weight", _weight())
        .withColumn("known", F.sum(col("weight") ** 2).over(by_passage))
        .withColumn("norm", sqrt(col("known") + oov_squared_norm))
        .filter(sqrt("known") >= min_similarity * col("norm"))
        .select("passage", "term", (col("weight") / col("norm")).alias("weight"))
    )
    return (
        skew_safe_join(
            passage_vectors,
            template_vectors,
            ["term"],
            spread_by=["passage"],
            how="inner",
        )
        .groupBy("passage", "template", "license", "category")
        .agg(F.round(F.sum(col("weight") * col("unit_weight")), 6).alias("similarity"))
        .filter(col("similarity") >= min_similarity)
        .select("passage", struct("license", "category", "similarity").alias("match"))
        .groupBy("passage")
        .agg(_best_match("match").alias("match"))
    )


def _resolve_inherited_licenses(scanned_files: DataFrame) -> DataFrame:
    """Return each directory's match ``inherited`` from the nearest license file in or above it, where one exists."""
    files_with_paths = scanned_files.dropna(subset=["repository", "path"])
    directory_licenses = (
        files_with_paths.filter("is_license_file")
        .groupBy("repository", col("directory").alias("ancestor"))
        .agg(_best_match("match").alias("match"))
    )
    ancestors = (
        files_with_paths.select("repository", "directory")
        .distinct()
        .withColumn("depth", explode(sequence(lit(0), size("directory"))))
        .withColumn("ancestor", F.slice("directory", 1, col("depth")))
    )
    return (
        skew_safe_join(
            ancestors,
            directory_licenses,
            ["repository", "ancestor"],
            spread_by=["directory"],
            how="inner",
        )
        .groupBy("repository", "directory")
        .agg(max_by("match", "depth").alias("inherited"))
    )


def _weight() -> Column:
    return (1 + log("count")) * col("idf")


def _best_match(match_col: str) -> Column:
    match = col(match_col)
    priority = (
        when(match["similarity"].isNull(), 2)
        .when(match["category"] == RESERVED, 1)
        .otherwise(0)
    )
    return min_by(match, struct(priority, -match["similarity"], match))
