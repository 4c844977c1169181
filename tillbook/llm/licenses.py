"""Detect licence texts and notices using the Dice coefficient over word bigrams.

The scan is a single projection of built-in functions, with no shuffle and no Python on the
executors. Two filters prune most comparisons without false negatives. To reach a coefficient t, a
passage's bigram count must be between t / (2 - t) and (2 - t) / t times the template's. Their
overlap must also reach that lower bound, so the passage must contain at least one of the
template's longest words.

Each text is scanned in one pass over its segments (``pieces``), which end at line or sentence
boundaries. Each segment starts a new span and extends the active spans (``runs``). A span stays
active until it is too large to match any template.
"""

import json
from collections.abc import Iterable, Sequence
from math import ceil

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tillbook.errors import SettingError
from tillbook.functions.expressions import literal, named
from tillbook.llm.batches import TEXT_EXPR, carried
from tillbook.llm.license_templates import TEMPLATES, Template

MIN_DICE = 0.85
# Capped because the templates are sent to the executors as literals in the query plan.
MAX_TEMPLATE_CHARS = 2_000_000

_SEPARATORS = r"[^\p{L}\p{N}]+"
_SENTENCE_BOUNDARY = r"[.!?]\s|\n"
_EPSILON = 1e-9
# A span's ``first`` is a segment index; ``start`` and ``stop`` are word offsets.
_INITIAL_SCAN_STATE = """CAST(struct(array(), 0, array(), array()) AS struct<
    last_word: array<string>,
    words_read: int,
    runs: array<struct<first: int, start: int, own: array<string>>>,
    hits: array<struct<
        minus_dice: double, license: string, passage: string, start: int, stop: int
    >>
>)"""


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    min_dice: float = MIN_DICE,
    passthrough_cols: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return each document's best ``license`` and ``dice``, plus all ``licenses`` and ``matches``.

    A passage is any span of consecutive lines or sentences, up to the whole text. Matching ignores
    case, punctuation, comment markers and the "licence"/"license" spelling. A passage matches its
    most similar template if the score is at least ``min_dice``. ``matches`` holds the best
    ``passage`` per licence, ordered by descending score, with ties broken by identifier. A passage
    mostly contained in a higher-scoring one in ``matches`` is not reported separately.

    If nothing matches, as with null or empty text, ``license`` and ``dice`` are null and the arrays
    are empty. Rows are scanned independently, including those with null or duplicate ids.
    """
    if not 0 < min_dice <= 1:
        raise SettingError("The coefficient must be above 0 and at most 1.")
    if sum(len(template.text) for template in templates) > MAX_TEMPLATE_CHARS:
        raise SettingError(
            f"The templates may have {MAX_TEMPLATE_CHARS} characters in all."
        )
    template_rows = _template_bigrams(docs.sparkSession, templates)
    min_ratio = min_dice / (2 - min_dice) - _EPSILON
    keywords = (
        ", ".join(map(literal, _prefilter_keywords(template_rows, min_ratio))) or "NULL"
    )

    hits = _bind(
        "candidates",
        _candidate_templates("whole", template_rows, min_ratio),
        f"if(size(candidates) > 0, {_find_matches('whole', min_dice, min_ratio)}, array())",
    )
    format_fn = "one -> (one.license AS license, -one.minus_dice AS dice, one.passage AS passage)"
    has_keyword = f"exists({_words('whole')}, word -> word IN ({keywords}))"
    matches = f"if({has_keyword}, transform({_best_match_per_license(hits)}, {format_fn}), array())"
    output_exprs = {
        "license": "get(found, 0).license",
        "dice": "get(found, 0).dice",
        "licenses": "array_sort(found.license)",
        "matches": "found",
    }
    fields = ", ".join(f"{sql} AS {name}" for name, sql in output_exprs.items())
    doc_matches = _bind("whole", TEXT_EXPR, matches)
    columns = F.expr(
        f"inline(transform(array({doc_matches}), found -> struct({fields})))"
    )
    return docs.select(*carried(passthrough_cols, output_exprs), columns)


def _bind(name: str, value: str, body: str) -> str:
    """Build SQL that evaluates ``value`` once and binds it to ``name`` within ``body``."""
    return f"transform(array({value}), {name} -> {body})[0]"


def _struct_array_literal(rows: list[dict], fields: str) -> str:
    """Build SQL for an array of structs that Spark constant-folds into a single literal."""
    return f"from_json({literal(json.dumps(rows))}, 'array<struct<{fields}>>')"


def _words(text: str) -> str:
    words = f"split(replace(lower({text}), 'licenc', 'licens'), {literal(_SEPARATORS)})"
    return f"array_remove({words}, '')"


def _bigrams(words: str) -> str:
    pairs = "transform(slice(words, 2, size(words)), (word, at) -> concat(words[at], ' ', word))"
    return _bind("words", words, f"array_distinct({pairs})")


def _candidate_templates(text: str, templates: list[Row], min_ratio: float) -> str:
    """Build SQL for the templates sharing enough bigrams with ``text`` for a passage to match."""
    table = _struct_array_literal(
        [row.asDict() for row in templates], "license string, bigrams array<string>"
    )
    can_match = f"size(array_intersect(known.bigrams, held)) >= {min_ratio!r}D * size(known.bigrams)"
    shared = f"array_intersect({_bigrams(_words(text))}, array_distinct(flatten({table}.bigrams)))"
    return _bind("held", shared, f"filter({table}, known -> {can_match})")


def _find_matches(text: str, min_dice: float, min_ratio: float) -> str:
    """Build SQL for the spans of ``text`` that match a template in ``candidates``."""
    tokenized = (
        f"filter(transform(pieces, (piece, at) -> (at AS at, {_words('piece')} AS words)), "
        "piece -> size(piece.words) > 0)"
    )
    stop = "state.words_read + size(piece.words)"
    best_match = _closest_template(stop, min_dice, min_ratio)
    hits = f"concat(state.hits, flatten(transform(runs, run -> {best_match})))"
    next_state = _bind(
        "runs",
        _active_spans(min_ratio),
        f"(slice(piece.words, -1, 1) AS last_word, {stop} AS words_read, runs AS runs, "
        f"{_prune_matches(hits)} AS hits)",
    )
    scan = f"aggregate({tokenized}, {_INITIAL_SCAN_STATE}, (state, piece) -> {next_state}, state -> state.hits)"
    max_template_size = "array_max(transform(candidates, known -> size(known.bigrams)))"
    segments = f"split({text}, {literal(f'(?<={_SENTENCE_BOUNDARY})')})"
    return _bind("pieces", segments, _bind("largest", max_template_size, scan))


def _active_spans(min_ratio: float) -> str:
    """Build SQL for spans ending at ``piece`` that are small enough for the ``largest`` template.

    Spans are nested, so equal bigram counts imply identical bigrams. Only the shorter span is kept.
    """
    extended_spans = _bind(
        "added",
        _bigrams("concat(state.last_word, piece.words)"),
        "transform(state.runs, run -> "
        "(run.first AS first, run.start AS start, array_union(run.own, added) AS own))",
    )
    new_span = f"(piece.at AS first, state.words_read AS start, {_bigrams('piece.words')} AS own)"
    within_size_limit = f"{min_ratio!r}D * size(run.own) <= largest"
    is_distinct = (
        "if(at + 1 < size(grown), size(run.own) > size(grown[at + 1].own), true)"
    )
    active_spans = f"filter(grown, (run, at) -> {within_size_limit} AND {is_distinct})"
    return _bind("grown", f"concat({extended_spans}, array({new_span}))", active_spans)


def _closest_template(stop: str, min_dice: float, min_ratio: float) -> str:
    """Build SQL for an array with the best match for ``run``, empty if below ``min_dice``."""
    eligible = (
        "filter(candidates, known -> least(size(run.own), size(known.bigrams)) "
        f">= {min_ratio!r}D * greatest(size(run.own), size(known.bigrams)))"
    )
    overlap = "size(array_intersect(run.own, known.bigrams))"
    dice = f"2D * {overlap} / (size(run.own) + size(known.bigrams))"
    scored = f"transform({eligible}, known -> (-{dice} AS minus_dice, known.license AS license))"
    matches = f"filter({scored}, one -> -one.minus_dice >= {min_dice!r}D)"
    text = "array_join(slice(pieces, run.first + 1, piece.at - run.first + 1), '')"
    terminator = literal(rf"(?:{_SENTENCE_BOUNDARY})\z")
    hit = (
        "(one.minus_dice AS minus_dice, one.license AS license, "
        f"regexp_replace({text}, {terminator}, '') AS passage, run.start AS start, {stop} AS stop)"
    )
    return f"transform(slice(array_sort({matches}), 1, 1), one -> {hit})"


def _prune_matches(hits: str) -> str:
    """Build SQL that drops hits outranked by a same-licence hit that can no longer be superseded.

    Spark copies the aggregation state for every segment, so repeated notices must not grow it.
    """
    is_closed = "one.stop <= coalesce(get(runs, 0).start, one.stop)"
    overlaps = "other.start < one.stop AND one.start < other.stop"
    supersedes = f"other.minus_dice < one.minus_dice AND {overlaps}"
    final = (
        f"filter(hits, one -> {is_closed} AND NOT exists(hits, other -> {supersedes}))"
    )
    is_outranked = "exists(safe, other -> other.license = one.license AND other < one)"
    return _bind(
        "hits", hits, _bind("safe", final, f"filter(hits, one -> NOT {is_outranked})")
    )


def _best_match_per_license(hits: str) -> str:
    """Build SQL for each licence's best hit that is not mostly inside a better selected hit.

    Without its last line, a line-wrapped notice can best match another version of its licence.
    """
    overlap = "least(one.stop, other.stop) - greatest(one.start, other.start)"
    is_contained = (
        f"other.minus_dice < one.minus_dice AND {overlap} > (one.stop - one.start) / 2"
    )
    is_suppressed = (
        f"exists(chosen, other -> other.license = one.license OR {is_contained})"
    )
    merge_fn = (
        f"(chosen, one) -> if({is_suppressed}, chosen, concat(chosen, array(one)))"
    )
    best_hits = f"aggregate(ranked, slice(ranked, 1, 0), {merge_fn})"
    return _bind("ranked", f"array_sort({hits})", best_hits)


def _template_bigrams(spark: SparkSession, templates: Sequence[Template]) -> list[Row]:
    """Collect template bigrams, normalised the same way as documents. Skip templates with none."""
    table = _struct_array_literal(
        [row._asdict() for row in templates], "license string, text string"
    )
    templates_df = spark.sql(f"SELECT inline({table})")
    bigrams_df = templates_df.select(
        "license", *named(bigrams=_bigrams(_words("text")))
    )
    return [template for template in bigrams_df.collect() if template.bigrams]


def _prefilter_keywords(templates: Iterable[Row], min_ratio: float) -> list[str]:
    """Select keywords so that any passage with enough bigram overlap contains at least one."""
    keywords = set()
    for template in templates:
        min_overlap = ceil(min_ratio * len(template.bigrams))
        uncovered = [set(bigram.split(" ")) for bigram in template.bigrams]
        while len(
            uncovered := [pair for pair in uncovered if keywords.isdisjoint(pair)]
        ) >= max(min_overlap, 1):
            keywords.add(
                max(set().union(*uncovered), key=lambda word: (len(word), word))
            )
    return sorted(keywords)
