"""Detect licence texts and notices in documents using the Dice coefficient over word bigrams.

Each text is compared as a whole, by paragraph, line and sentence, and by multi-paragraph spans
that begin and end with template wording. This finds both a short notice in a long page and a
multi-clause licence at the top of a long file. Normalisation removes case, punctuation and comment
markers, and standardises "licence", "https" and version formats. Only built-in Spark functions are
used.
"""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from tillhouse.functions import exprs
from tillhouse.llm.frames import (
    select_keyed_texts,
    range_array,
    staged,
    unpack_row_struct,
    join_document_results,
)
from tillhouse.llm.licence_templates import standard_templates
from tillhouse.storage.frames import create_small_df

MAX_TEMPLATE_BIGRAMS = 500_000
"""The template index is broadcast, so larger template sets are rejected."""

# Paragraph, line and sentence delimiters.
_SPLIT_PATTERNS = (r"\n[^\p{L}\p{N}\n]*\n", r"\R", r"(?<=[.!?])\s+|\R")
# Zero-width paragraph boundary, so that splitting preserves every character.
_BEFORE_BLANK_LINE = r"(?=(?:\n[^\p{L}\p{N}\n]*+){2}[\p{L}\p{N}])"
_PARAGRAPHS_EXPR = f"split(text, r'{_BEFORE_BLANK_LINE}')"
# Regex replacements that standardise equivalent spellings in lower-cased text.
_NORMALIZATION_RULES = {
    "licence": "license",
    "https:": "http:",
    r"v(?<!\wv)\.? ?(?=\d)": "version ",
}
# Matches a word, or a version number without its trailing ".0".
_WORD_PATTERN = r"([\p{L}\p{N}]++(?:\.(?!0\b)\d++)*+)(?:\.0\b)?"


def find_licence_matches(
    docs: DataFrame, templates: DataFrame | None = None, threshold: float = 0.8
) -> DataFrame:
    """Match passages of each `text` against `templates` (`licence`, `text`) or the standard set.

    Returns `doc_id`, `row_key`, `licence`, `dice`, the `common` bigram count and the `passage` for
    each distinct passage whose best template meets `threshold`. Ties are broken by licence name.
    Among overlapping passages, the one with the most common bigrams is kept, so the opening
    clauses of a licence are not mistaken for a shorter licence.

    Null texts, texts with fewer than two words and unnamed templates never match. Input rows are
    deduplicated, and null ids are preserved.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    if templates is None:
        schema = {"licence": "string", "text": "string"}
        templates = create_small_df(docs.sparkSession, schema, standard_templates())
    min_dice = Fraction(threshold).limit_denominator(1_000_000)
    # Two sets can meet the threshold only if the smaller is at least this fraction of the larger.
    size_ratio = min_dice / (2 - min_dice)
    index = _build_template_index(templates)
    prefilter_hashes = _select_prefilter_bigrams(index, size_ratio)
    split_exprs = ", ".join(f"split(text, r'{pattern}')" for pattern in _SPLIT_PATTERNS)
    parts_expr = f"array_distinct(concat(array(text), {split_exprs}))"
    candidates = (
        select_keyed_texts(docs)
        .filter(_contains_any_bigram("text", prefilter_hashes))
        .distinct()
    )
    candidates = staged(_mark_candidate_paragraphs(candidates, prefilter_hashes))
    bigrams = _with_bigrams(
        candidates.selectExpr(
            "row_key", f"posexplode_outer({parts_expr}) AS (number, part)"
        ),
        "part",
    ).selectExpr(
        "row_key", "number", "size(bigrams) AS size", "explode(bigrams) AS bigram"
    )

    size_cols = "size, template_size"
    part_counts = (
        bigrams.join(broadcast(index), "bigram")
        .filter(
            _ratio_at_least(f"least({size_cols})", size_ratio, f"greatest({size_cols})")
        )
        .groupBy("row_key", "number", "size", "licence", "template", "template_size")
        .agg(*exprs(common="count(*)"))
        .selectExpr("*", "0 AS head", "0 AS tail")
    )
    span_counts = _count_span_overlaps(candidates, index, size_ratio).selectExpr(
        "*", "0 AS number"
    )
    negated_dice = "-2 * common / (size + template_size)"
    best_match = (
        f"min(struct({negated_dice} AS lack, licence, head, tail, number, common))"
    )
    matches = (
        part_counts.unionByName(span_counts)
        .filter(_ratio_at_least("2 * common", min_dice, "size + template_size"))
        .groupBy("row_key", "head", "tail", "number")
        .agg(*exprs(best=best_match))
        .groupBy("row_key")
        .agg(*exprs(matches="collect_list(best)"))
    )
    return _drop_overlapping_matches(
        candidates.join(matches, "row_key")
        .selectExpr("*", f"explode(array({parts_expr})) AS parts")
        .selectExpr("*", f"explode(array({_PARAGRAPHS_EXPR})) AS paragraphs")
    )


def scan_licences(
    docs: DataFrame, templates: DataFrame | None = None, threshold: float = 0.8
) -> DataFrame:
    """Add each text's best `licence` with its `dice` and `passage`, plus all matched `licences`.

    The best match shares the most bigrams with its template, with ties broken by Dice score. If
    nothing matches, the first three columns are null and the list is empty. All rows are
    preserved, and existing columns with the same names are overwritten.
    """
    best_match = (
        "min(struct(-common AS brevity, -dice AS lack, licence, dice, passage))"
    )
    results = staged(
        find_licence_matches(docs, templates, threshold)
        .groupBy("doc_id", "row_key")
        .agg(*exprs(best=best_match, licences="array_sort(collect_set(licence))"))
    )
    return unpack_row_struct(
        join_document_results(docs, results),
        licence="best.licence",
        dice="best.dice",
        passage="best.passage",
        licences="coalesce(licences, array())",
    )


def _ratio_at_least(amount: str, min_ratio: Fraction, total: str) -> str:
    return (
        f"({amount}) * {min_ratio.denominator}L >= ({total}) * {min_ratio.numerator}L"
    )


def _extract_words(text_expr: str) -> str:
    text_expr = f"lower({text_expr})"
    for pattern, replacement in _NORMALIZATION_RULES.items():
        text_expr = f"regexp_replace({text_expr}, r'{pattern}', '{replacement}')"
    return f"regexp_extract_all({text_expr}, r'{_WORD_PATTERN}', 1)"


def _with_bigrams(df: DataFrame, text_expr: str) -> DataFrame:
    """Add each text's distinct `bigrams`. Exploding stops Spark from re-evaluating expressions."""
    bigrams_expr = f"transform({range_array('1', 'size(words)')}, i -> words[i - 1] || ' ' || words[i])"
    return df.selectExpr(
        "*", f"explode(array({_extract_words(text_expr)})) AS words"
    ).selectExpr(
        "* EXCEPT (words)", f"explode(array(array_distinct({bigrams_expr}))) AS bigrams"
    )


def _build_template_index(templates: DataFrame) -> DataFrame:
    """Build an inverted index with one row per template and `bigram`."""
    valid_templates = templates.selectExpr("string(licence)", "string(text)").dropna()
    index = staged(
        _with_bigrams(valid_templates, "text")
        .selectExpr(
            "licence",
            "xxhash64(bigrams) AS template",
            "size(bigrams) AS template_size",
            "explode(bigrams) AS bigram",
        )
        .distinct()
    )
    if index.count() > MAX_TEMPLATE_BIGRAMS:
        raise ValueError(f"the templates have more than {MAX_TEMPLATE_BIGRAMS} bigrams")
    return index


def _select_prefilter_bigrams(index: DataFrame, size_ratio: Fraction) -> list[int]:
    """Return the bigram hashes of a prefix filter that discards most texts before a shuffle.

    A match contains at least `size_ratio` of its template's bigrams, so it must intersect any
    subset larger than the remaining fraction. The longest bigrams are chosen as they tend to be
    the rarest.
    """
    longest_first = (
        "PARTITION BY licence, template ORDER BY length(bigram) DESC, bigram"
    )
    rank_expr = f"row_number() OVER ({longest_first}) - 1"
    ranked = index.selectExpr("bigram", "template_size", f"{rank_expr} AS longer")
    prefix_bigrams = ranked.filter(
        _ratio_at_least("template_size - longer", size_ratio, "template_size")
    )
    hash_expr = (
        "xxhash64(substring_index(bigram, ' ', 1), substring_index(bigram, ' ', -1))"
    )
    return [row[0] for row in prefix_bigrams.selectExpr(hash_expr).distinct().collect()]


def _contains_any_bigram(text_expr: str, bigram_hashes: list[int]) -> str:
    hash_literals = ", ".join(f"{value}L" for value in bigram_hashes)
    is_match = f"xxhash64(words[i - 1], words[i]) IN ({hash_literals or 'NULL'})"
    has_match = f"exists({range_array('1', 'size(words)')}, i -> {is_match})"
    return f"exists(array({_extract_words(text_expr)}), words -> {has_match})"


def _mark_candidate_paragraphs(
    texts: DataFrame, prefilter_hashes: list[int]
) -> DataFrame:
    """Add `marked`, the 1-based indices of the paragraphs that contain a prefilter bigram."""
    marked_expr = f"filter(sequence(1, size(paragraphs)), n -> {_contains_any_bigram('paragraphs[n - 1]', prefilter_hashes)})"
    with_paragraphs = texts.selectExpr(
        "*", f"explode(array({_PARAGRAPHS_EXPR})) AS paragraphs"
    )
    return with_paragraphs.selectExpr(*texts.columns, f"{marked_expr} AS marked")


def _count_span_overlaps(
    texts: DataFrame, index: DataFrame, size_ratio: Fraction
) -> DataFrame:
    """Count each paragraph span's bigrams (`size`) and those shared with each template (`common`).

    A span extends from the `head`-th marked paragraph to the `tail`-th, including all paragraphs
    in between. A long licence has thousands of spans, so counts use cumulative sums instead of
    materialising each span's text. A tail that adds no new bigram does not produce a span.
    """
    max_template_size = index.selectExpr("max(template_size)").first()[0] or 0
    max_size = int(max_template_size / size_ratio)
    occurrences = staged(_explode_span_bigrams(texts, max_size))

    def accumulate_counts(df: DataFrame, *keys: str) -> DataFrame:
        window = f"OVER (PARTITION BY {', '.join(keys)}, head ORDER BY tail)"
        return (
            df.groupBy(*keys, "first_head", "last_head", "tail")
            .agg(*exprs(gain="count(*)"))
            .selectExpr("*", "explode(sequence(first_head, last_head)) AS head")
            .groupBy(*keys, "head", "tail")
            .agg(*exprs(gain="sum(gain)"))
            .selectExpr(
                "*", f"sum(gain) {window} AS total", f"lead(tail) {window} AS next_tail"
            )
        )

    keys = ("row_key", "licence", "template", "template_size")
    overlap_counts = (
        accumulate_counts(occurrences.join(broadcast(index), "bigram"), *keys)
        .filter(_ratio_at_least("total", size_ratio, "template_size"))
        .selectExpr(*keys, "head", "tail AS first_tail", "next_tail", "total AS common")
    )
    return (
        accumulate_counts(occurrences, "row_key")
        .filter(f"head < tail AND total <= {max_size}")
        .selectExpr("row_key", "head", "tail", "total AS size")
        .join(overlap_counts, ["row_key", "head"])
        .filter("first_tail <= tail AND (next_tail IS NULL OR tail < next_tail)")
        .drop("first_tail", "next_tail")
    )


def _explode_span_bigrams(texts: DataFrame, max_size: int) -> DataFrame:
    """Emit each `bigram` first seen at `tail` by spans starting from `first_head` to `last_head`.

    Heads whose spans are guaranteed to exceed `max_size` bigrams by that point are pruned.
    """

    def tag_word_positions(text_expr: str, tail_expr: str) -> str:
        return f"transform({_extract_words(text_expr)}, word -> struct(word, k + 1 AS head, {tail_expr} AS tail))"

    gap_text = "array_join(slice(paragraphs, n + 1, coalesce(get(marked, k + 1) - n - 1, 0)), '')"
    segment_words = f"concat({tag_word_positions('paragraphs[n - 1]', 'k + 1')}, {tag_word_positions(gap_text, 'k + 2')})"
    occurrence_expr = """struct(
        words[i - 1].word || ' ' || words[i].word AS bigram,
        words[i - 1].head AS last_head, words[i].tail AS tail
    )"""
    previous_head = "lag(last_head, 1, 0) OVER (PARTITION BY row_key, bigram ORDER BY last_head, tail)"
    occurrences = (
        texts.filter("size(marked) > 1")
        .selectExpr(
            "row_key", "marked", f"explode(array({_PARAGRAPHS_EXPR})) AS paragraphs"
        )
        .selectExpr(
            "*",
            f"explode(array(flatten(transform(marked, (n, k) -> {segment_words})))) words",
        )
        .selectExpr(
            "row_key",
            f"inline(transform({range_array('1', 'size(words)')}, i -> {occurrence_expr}))",
        )
        .selectExpr("*", f"{previous_head} AS used_before")
    )
    # Bigrams whose first occurrence in the text falls inside a span give a lower bound on its size.
    cumulative_distinct = "sum(novel) OVER (PARTITION BY row_key ORDER BY tail)"
    lookback_window = f"PARTITION BY row_key ORDER BY known RANGE BETWEEN {max_size} PRECEDING AND CURRENT ROW"
    head_bounds = (
        occurrences.groupBy("row_key", "tail")
        .agg(*exprs(novel="count_if(used_before = 0)"))
        .selectExpr("*", f"{cumulative_distinct} AS known")
        .selectExpr("row_key", "tail", f"min(tail) OVER ({lookback_window}) AS reach")
    )
    return (
        occurrences.join(head_bounds, ["row_key", "tail"])
        .selectExpr("*", "greatest(used_before + 1, reach) AS first_head")
        .filter("first_head <= last_head")
        .drop("used_before", "reach")
    )


def _extract_passage(match: str) -> str:
    """Build SQL for a match's text: an element of `parts`, or a span if `head` is non-zero."""
    first = f"marked[{match}.head - 1]"
    last = f"marked[{match}.tail - 1]"
    span_text = rf"btrim(array_join(slice(paragraphs, {first}, {last} - {first} + 1), ''), '\r\n')"
    return f"if({match}.head = 0, parts[{match}.number], {span_text})"


def _drop_overlapping_matches(matched: DataFrame) -> DataFrame:
    """Greedily select non-overlapping `matches`, most common bigrams first, and emit a row each.

    A passage that appears more than once in the text is located at its first occurrence.
    """
    sorted_matches = f"""array_sort(transform(matches, m -> struct(
        -m.common AS brevity, m.lack, m.head, m.tail, m.number, m.licence,
        instr(text, {_extract_passage("m")}) AS start, length({_extract_passage("m")}) AS length
    )))"""
    overlaps = "exists(kept, k -> k.start < m.start + m.length AND m.start < k.start + k.length)"
    merge_expr = f"(kept, m) -> if({overlaps}, kept, array_append(kept, m))"
    return (
        matched.selectExpr("*", f"explode(array({sorted_matches})) AS placed")
        .selectExpr(
            "*",
            f"explode(aggregate(placed, slice(placed, 1, 0), {merge_expr})) AS found",
        )
        .selectExpr(
            "doc_id",
            "row_key",
            "found.licence",
            "-found.lack AS dice",
            "-found.brevity AS common",
            f"{_extract_passage('found')} AS passage",
        )
    )
