"""Licence detection using only Spark built-ins: TF-IDF template matching, then directory inheritance."""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedwright.functions.text import fingerprint
from feedwright.llm.columns import unique_column_name, sanitize_text
from feedwright.llm.license_templates import RIGHTS_RESERVED, TEMPLATES
from feedwright.operators.spread import lookup_join
from feedwright.storage import materialize

UNKNOWN_LICENSE = "NOASSERTION"

# Legal keyword stems. A passage containing one counts as part of the file's header, wherever it appears.
_LEGAL_STEMS = (
    "licen",
    "copyright",
    "rights reserved",
    "public domain",
    "permission",
    "redistribut",
    "warrant",
    "free software",
    "the software",
    "this software",
)
# The first-letter lookahead avoids evaluating the alternation at most positions.
_LEGAL_KEYWORD_PATTERN = (
    f"(?i)(?=[{''.join(stem[0] for stem in _LEGAL_STEMS)}])(?:{'|'.join(_LEGAL_STEMS)})"
)
_LICENSE_FILE_PATTERN = (
    r"(?i)(^|/)((un)?licen[sc]e|copying)([.-][\w-]+)?(\.(txt|md|rst))?$"
)
_SOURCE_FILE_PATTERN = (
    r"(?i)\.(py|js|ts|java|scala|c|h|cc|cpp|go|rs|rb|php|sh|json|html)$"
)
_COMMENT_BLOCK_PATTERN = r"(?m:^)(?:[ \t]*+(?:#|//|/?\*|--|;)[^\n]*+\n?)++"
_SENTENCE_PATTERN = r"(?:[^\n.]++|\.(?! ++\p{Lu}))++"
_MAX_TEMPLATE_CHARS = 5_000_000
# Licence texts also mention other licences, so a single paragraph must meet this stricter threshold.
_MIN_PARAGRAPH_COSINE = 0.8


def scan_licenses(
    files: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    *,
    min_cosine: float = 0.5,
    min_margin: float = 0.01,
    path_col: str = "path",
    text_col: str = "text",
) -> DataFrame:
    """Detect each file's licence, replacing its text with ``license``, ``cosine``, ``origin`` and ``license_path``.

    A file's header consists of its sentences and comment blocks that contain legal keywords; for a LICENSE
    or COPYING file it is the full text. The header gets the licence of the nearest ``(license, text)``
    template if the cosine similarity is at least ``min_cosine``. Otherwise, matching falls back to the
    best line or, in a licence file, the first paragraph that closely matches a template, such as a title.
    In these cases ``origin`` is ``own``. If another licence ties with the nearest or is within
    ``min_margin`` of it, the result is ``NOASSERTION``.

    Other files, including those that only state "all rights reserved", inherit from the best-matching
    licence file in the nearest ancestor directory that has one, with ``origin`` set to ``inherited``. If
    that file matches no template, its licence is ``NOASSERTION``: unknown terms must not fall back to a
    licence higher up the tree. With no own or inherited licence, ``origin`` is ``none`` and the other added
    columns are null.

    A null text has no header, a null path inherits nothing, duplicate rows get the same result, and
    empty input returns an empty DataFrame.
    Texts are read once and never shuffled, and headers are deduplicated before matching.
    """
    path = F.col(path_col)
    is_license_file = F.coalesce(
        path.rlike(_LICENSE_FILE_PATTERN) & ~path.rlike(_SOURCE_FILE_PATTERN),
        F.lit(False),
    )
    header_col, digest_col, folder_col, own_col, inherited_col = (
        unique_column_name(files, base_name)
        for base_name in ("header", "digest", "folder", "own", "inherited")
    )
    header_text = F.when(is_license_file, F.lower(sanitize_text(text_col))).otherwise(
        _extract_legal_passages(sanitize_text(text_col))
    )
    scanned = materialize(files.withColumn(header_col, header_text).drop(text_col))
    header_digest = fingerprint(F.concat(is_license_file.cast("string"), header_col))
    scanned = scanned.withColumns(
        {digest_col: header_digest, folder_col: _parent_dir(path)}
    )

    headers = (
        scanned.select(digest_col, header_col, is_license_file)
        .toDF("digest", "text", "is_whole")
        .dropna()
        .distinct()
    )
    matches = _match_headers(headers, templates, min_cosine, min_margin)
    matched = lookup_join(
        scanned.drop(header_col), matches.toDF(digest_col, own_col), [digest_col]
    )

    own_license = F.struct(
        F.coalesce(F.col(own_col).license, F.lit(UNKNOWN_LICENSE)).alias("license"),
        F.col(own_col).cosine.alias("cosine"),
    )
    license_files = matched.filter(is_license_file).select(
        F.col(folder_col).alias("ancestor"),
        own_license.withField("path", path).alias("terms"),
    )
    folder_licenses = _find_nearest_ancestor_licenses(
        scanned.select(F.col(folder_col).alias("folder")).dropna().distinct(),
        license_files,
    )
    joined = lookup_join(
        matched, folder_licenses.toDF(folder_col, inherited_col), [folder_col]
    )

    prefer_inherited = (F.col(own_col).license == RIGHTS_RESERVED) & F.col(
        inherited_col
    ).isNotNull()
    has_own_license = is_license_file | (F.col(own_col).isNotNull() & ~prefer_inherited)
    resolved = F.when(has_own_license, own_license.withField("path", path)).otherwise(
        F.col(inherited_col)
    )
    origin = (
        F.when(has_own_license, "own")
        .when(F.col(inherited_col).isNotNull(), "inherited")
        .otherwise("none")
    )
    output_columns = {
        "license": resolved.license,
        "cosine": resolved.cosine,
        "origin": origin,
        "license_path": resolved.path,
    }
    return joined.withColumns(output_columns).drop(
        digest_col, folder_col, own_col, inherited_col
    )


def find_nearest_templates(
    headers: DataFrame, templates: Sequence[tuple[str, str]]
) -> DataFrame:
    """Return ``(digest, license, cosine, margin)`` for each ``(digest, text)`` row sharing a term with a template.

    The margin is the difference in cosine similarity between the best and second-best licence.
    Terms are word unigrams and bigrams, weighted by ``1 + log(count)`` times their IDF over the
    templates. Out-of-vocabulary terms get the maximum IDF, which lowers the similarity.
    """
    postings = _build_template_postings(headers.sparkSession, templates)
    terms = _term_counts(headers, "digest").join(F.broadcast(postings), "term", "left")
    weight = F.col("tf") * F.coalesce("idf", _idf(F.lit(1), len(templates)))
    # An extra entry with a null template computes the header's squared norm in the same aggregation.
    norm_entry = F.struct(
        F.lit(None).cast("int").alias("template"),
        F.lit("").alias("license"),
        weight.alias("weight"),
    )
    entries = F.concat(F.array(norm_entry), F.coalesce("entries", F.array()))
    dot_products = (
        terms.select("digest", weight.alias("own_weight"), F.inline(entries))
        .groupBy("digest", "template", "license")
        .agg(F.sum(F.col("own_weight") * F.col("weight")).alias("product"))
    )
    by_license = dot_products.groupBy(
        "digest", "license", F.col("template").isNull().alias("is_norm")
    )
    candidate = F.struct((-F.round("product", 9)).alias("negated"), "license")
    ranked = (
        by_license.agg(F.max("product").alias("product"))
        .groupBy("digest")
        .agg(
            F.sort_array(F.collect_list(F.when(~F.col("is_norm"), candidate))).alias(
                "ranking"
            ),
            F.sqrt(F.max(F.when(F.col("is_norm"), F.col("product")))).alias("norm"),
        )
    )
    best_cosine, second_cosine = (
        F.coalesce(-F.get("ranking", rank).negated / F.col("norm"), F.lit(0.0))
        for rank in (0, 1)
    )
    return ranked.filter(F.size("ranking") > 0).select(
        "digest",
        F.get("ranking", 0).license.alias("license"),
        F.round(best_cosine, 6).alias("cosine"),
        F.round(best_cosine - second_cosine, 6).alias("margin"),
    )


def _match_headers(
    headers: DataFrame,
    templates: Sequence[tuple[str, str]],
    min_cosine: float,
    min_margin: float,
) -> DataFrame:
    """Return ``(license, cosine)`` per digest for the whole header, falling back to a line or paragraph."""
    legal_lines = F.filter(
        F.split("text", "\n"), lambda line: line.rlike(_LEGAL_KEYWORD_PATTERN)
    )
    segments = F.when(F.col("is_whole"), F.split("text", r"\n[^\w\n]*+\n")).otherwise(
        legal_lines
    )
    exploded = headers.select(
        "*",
        F.posexplode(F.array_union(F.array("text"), segments)).alias("part", "piece"),
    )
    keyed_segments = exploded.select(
        F.struct("digest", "is_whole", "part"), "piece"
    ).toDF("digest", "text")
    matches = find_nearest_templates(keyed_segments, templates).select(
        "digest.*", "license", "cosine", "margin"
    )
    paragraph_no = F.when(F.col("is_whole"), F.col("part")).otherwise(0)
    threshold = F.when(
        paragraph_no > 0, max(_MIN_PARAGRAPH_COSINE, min_cosine)
    ).otherwise(min_cosine)
    is_rights_reserved = F.col("license") == RIGHTS_RESERVED
    candidates = matches.filter(
        (F.col("cosine") >= threshold) & ~(is_rights_reserved & (paragraph_no > 0))
    )
    sort_key = F.struct(
        is_rights_reserved, F.col("part") > 0, paragraph_no, -F.col("cosine"), "license"
    )
    license_id = F.when(F.col("margin") >= min_margin, F.col("license")).otherwise(
        UNKNOWN_LICENSE
    )
    return candidates.groupBy("digest").agg(
        F.min_by(F.struct(license_id.alias("license"), "cosine"), sort_key)
    )


def _build_template_postings(
    spark: SparkSession, templates: Sequence[tuple[str, str]]
) -> DataFrame:
    """Build an inverted index of each term's ``idf`` and its weight in each L2-normalized template.

    Raises ``ValueError`` if there are no templates or their total size exceeds the limit.
    """
    if not templates or sum(len(text) for _, text in templates) > _MAX_TEMPLATE_CHARS:
        raise ValueError(
            f"give at least one template, and at most {_MAX_TEMPLATE_CHARS} characters in all"
        )
    templates_json = json.dumps(
        [{"license": name, "text": text.lower()} for name, text in templates]
    )
    rows = F.from_json(
        F.lit(templates_json), "ARRAY<STRUCT<license: STRING, text: STRING>>"
    )
    texts = spark.range(0, 1, 1, 1).select(F.posexplode(rows).alias("template", "row"))
    counts = _term_counts(texts.select("template", "row.*"), "template", "license")
    weighted = counts.withColumn(
        "idf", _idf(F.count("*").over(Window.partitionBy("term")), len(templates))
    )
    weight = F.col("tf") * F.col("idf")
    normalized = weighted.withColumn(
        "weight", weight / F.sqrt(F.sum(weight**2).over(Window.partitionBy("template")))
    )
    return normalized.groupBy("term", "idf").agg(
        F.collect_list(F.struct("template", "license", "weight")).alias("entries")
    )


def _term_counts(texts: DataFrame, *keys: str) -> DataFrame:
    words = F.col("words")
    bigrams = F.zip_with(
        words,
        F.slice(words, 2, F.size(words)),
        lambda word, next_word: F.concat(word, F.lit(" "), next_word),
    )
    return (
        texts.select(
            *keys,
            F.regexp_extract_all(
                "text", F.lit(r"[a-z]++[0-9]*+|[0-9]++(?:\.[0-9]++)?"), 0
            ).alias("words"),
        )
        .select(
            *keys, F.explode(F.concat(words, F.array_compact(bigrams))).alias("term")
        )
        .groupBy(*keys, "term")
        .agg((1 + F.log(F.count("*"))).alias("tf"))
    )


def _idf(doc_frequency: Column, n_templates: int) -> Column:
    return F.log((1 + n_templates) / doc_frequency)


def _extract_legal_passages(text: Column) -> Column:
    """Return the lower-cased sentences and comment blocks containing legal keywords, or null if there are none."""
    passages = F.regexp_extract_all(
        text, F.lit(f"{_COMMENT_BLOCK_PATTERN}|{_SENTENCE_PATTERN}"), 0
    )
    legal_passages = F.filter(
        passages, lambda passage: passage.rlike(_LEGAL_KEYWORD_PATTERN)
    )
    return F.when(
        text.rlike(_LEGAL_KEYWORD_PATTERN), F.lower(F.array_join(legal_passages, "\n"))
    )


def _parent_dir(path: Column) -> Column:
    """Return the parent directory with its trailing slash, or an empty string for a top-level path."""
    return F.left(path, F.length(path) - F.length(F.substring_index(path, "/", -1)))


def _find_nearest_ancestor_licenses(
    folders: DataFrame, license_files: DataFrame
) -> DataFrame:
    """Return ``(folder, terms)`` from the nearest licence file at or above each folder, joining on path prefixes."""
    sort_key = F.struct(
        -F.coalesce("terms.cosine", F.lit(0.0)), "terms.path", "terms.license"
    )
    best_per_folder = license_files.groupBy("ancestor").agg(
        F.min_by("terms", sort_key).alias("terms")
    )
    depths = F.sequence(F.lit(0), F.size(F.split("folder", "/")) - 1)
    ancestors = folders.withColumn("depth", F.explode(depths)).withColumn(
        "ancestor",
        F.when(F.col("depth") == 0, "").otherwise(
            F.concat(F.expr("substring_index(folder, '/', depth)"), F.lit("/"))
        ),
    )
    return (
        lookup_join(ancestors, best_per_folder, ["ancestor"], "inner")
        .groupBy("folder")
        .agg(F.max_by("terms", "depth"))
    )
