"""Quality rules that compare a document with what is usual in its language.

Two base rules reject texts that are very short or repeat themselves. The others are judged by two
histograms, one of character classes and one of the language's commonest words. Each is compared with
the language's reference by the Jensen-Shannon distance, which runs from 0 to 1. Symbol soup and
shouting stray from the first; keyword lists, which lack the small words of prose, from the second.

The references come from the whole corpus. A bin's reference is its median share, so they are not
pulled towards the junk. Everything is made of built-in functions and runs in the JVM.
"""

import math
import string
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    array_prepend,
    char,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    element_at,
    explode,
    expr,
    find_in_set,
    get,
    greatest,
    inline,
    least,
    lit,
    log2,
    octet_length,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    replace,
    sequence,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from starmart.llm.texts import passthrough_columns
from starmart.operators.joins import lookup_join
from starmart.operators.ranking import top_per_group
from starmart.storage import settle

WORD = r"[^\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"
# Besides lower-case or caseless letters, white space and the rest: capitals, digits, the punctuation of
# prose, and the signs of markup.
CHARACTER_CLASSES = (r"\p{Lu}", r"\p{N}", r""".,;:'"()\-""", SYMBOLS)
PLAIN_CHARACTERS = r"[\x20\x09-\x0D\p{Ll}\p{Lo}\p{Lm}\p{M}]+"
# Shares are rounded to this many steps, which bounds the state of an exact median.
SHARE_STEPS = 2_000

BASE_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)
RESULT_COLUMNS = (*BASE_COLUMNS, "kept", "char_distance", "word_distance")


@dataclass(frozen=True)
class QualityRules:
    min_words: int = 20
    repeat_window: int = 8
    max_repeat_percent: int = 30
    # The word histogram has a bin for each of this many words, and one for all other words.
    common_words: int = 24
    max_char_distance: float = 0.25
    max_word_distance: float = 0.22
    # The guards: a histogram of fewer characters or words, or a reference from fewer texts, says too little.
    min_histogram_chars: int = 100
    min_histogram_words: int = 50
    min_reference_texts: int = 10

    def __post_init__(self):
        if not 0 < self.common_words < 128 or self.repeat_window < 1:
            raise ValueError(
                "common_words must be between 1 and 127, and repeat_window positive"
            )


def apply_quality_rules(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Measure the ``text`` of each row and judge it against the other rows of its ``lang``.

    Words are split at ASCII white space. The result has:

    - ``n_words``, ``word_chars`` (their code points) and ``n_symbols`` (characters of ``#*$%&|<>``);
    - ``n_dup_lines``: the lines with a word that equal an earlier line;
    - ``n_repeat_words``: the words in windows that occur twice or more, first occurrences included;
    - ``base_failed``: too few words, or too many of them repeated;
    - ``kept``: not ``base_failed``, and neither distance is above its limit;
    - ``char_distance`` and ``word_distance``: null where a guard applies, which rejects nothing.

    Null and empty texts count 0 everywhere and fail. Rows without a language are compared with each
    other by their characters only. Copies count once towards a reference.
    """
    texts = docs.select(
        struct(*passthrough_columns(keep, RESULT_COLUMNS)).alias("row"),
        coalesce(col("lang").cast("string"), lit("")).alias("lang"),
        coalesce(col("text").cast("string"), lit("")).alias("text"),
    )
    with_words = lookup_join(
        texts, _common_words(texts, rules), "lang", "left", spread_by="text"
    )
    measures = _let(
        _split_words(col("text")), lambda words: _compute_metrics(words, rules)
    )
    base_failed = (col("n_words") < rules.min_words) | (
        100 * col("n_repeat_words") > rules.max_repeat_percent * col("n_words")
    )
    measured = with_words.select("row", "lang", inline(array(measures)))
    measured = settle(measured.withColumn("base_failed", base_failed))

    compared = lookup_join(
        measured,
        _reference_distributions(measured, rules),
        "lang",
        "left",
        spread_by="char_counts",
    )
    char_distance = col("char_distance")
    word_distance = col("word_distance")
    strays = (char_distance > rules.max_char_distance) | (
        word_distance > rules.max_word_distance
    )
    return (
        compared.withColumn(
            "char_distance", jensen_shannon(col("char_counts"), col("char_reference"))
        )
        .withColumn(
            "word_distance", jensen_shannon(col("word_counts"), col("word_reference"))
        )
        .select(
            "row.*",
            *BASE_COLUMNS,
            (~col("base_failed") & ~coalesce(strays, lit(False))).alias("kept"),
            "char_distance",
            "word_distance",
        )
    )


def jensen_shannon(counts: Column, reference: Column) -> Column:
    """The distance of a histogram of ``counts`` from the shares in ``reference``, less sampling noise.

    ``n`` draws from the reference itself diverge from it by about ``(bins - 1) / (8 n ln 2)`` bits. That
    much is taken off, so that one limit suits short and long texts.
    """

    def towards_middle(share: Column, other: Column) -> Column:
        return when(share > 0, share * log2(2 * share / (share + other))).otherwise(0.0)

    def distance(total: Column) -> Column:
        shares = transform(counts, lambda count: count / total)
        terms = zip_with(
            shares, reference, lambda p, q: towards_middle(p, q) + towards_middle(q, p)
        )
        noise = (size(counts) - 1) / (8 * math.log(2) * total)
        divergence = greatest(_sum(terms) / 2 - noise, lit(0.0))
        return when((total > 0) & reference.isNotNull(), sqrt(divergence))

    return _let(_sum(counts), distance)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, and not per element where a lambda uses it."""
    return transform(array(value), body)[0]


def _sum(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda total, value: total + value)


def _split_words(text: Column) -> Column:
    return regexp_extract_all(text, lit(WORD), 0)


def _common_words(texts: DataFrame, rules: QualityRules) -> DataFrame:
    """For each language, its most frequent words without a comma, as written, joined by commas."""
    words = texts.filter("lang <> ''").select(
        "lang", explode(_split_words(col("text"))).alias("word")
    )
    counts = words.filter("NOT contains(word, ',')").groupBy("lang", "word").count()
    top = top_per_group(counts, ["lang"], "count", "word", rules.common_words, "place")
    listed = array_join(sort_array(collect_list("word")), ",")
    return settle(top.groupBy("lang").agg(listed.alias("common_words")))


def _compute_metrics(words: Column, rules: QualityRules) -> Column:
    text, n_words = col("text"), size(words)
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD))
    word_counts = _word_histogram(words, rules.common_words)

    def with_characters(char_counts: Column) -> Column:
        n_chars = _sum(char_counts)
        counts = {
            "n_words": n_words,
            "word_chars": n_chars - char_counts[0],
            "n_symbols": element_at(char_counts, -1),
            "n_dup_lines": _let(
                lines, lambda found: size(found) - size(array_distinct(found))
            ),
            "n_repeat_words": _count_repeated_words(words, rules.repeat_window),
        }
        return struct(
            *(count.cast("long").alias(name) for name, count in counts.items()),
            when(n_chars >= rules.min_histogram_chars, char_counts).alias(
                "char_counts"
            ),
            when(n_words >= rules.min_histogram_words, word_counts).alias(
                "word_counts"
            ),
        )

    return _let(_character_histogram(text, words), with_characters)


def _character_histogram(text: Column, words: Column) -> Column:
    """The counts of white space, small or caseless letters, the rest and each of ``CHARACTER_CLASSES``."""

    def histogram(marked: Column) -> Column:
        def of_words(word_chars: Column) -> Column:
            return array(F.length(text) - word_chars, word_chars - F.length(marked))

        def with_rest(counts: Column) -> Column:
            return array_prepend(counts, F.length(marked) - _sum(counts).cast("int"))

        classes = [
            F.length(regexp_replace(marked, f"[^{members}]+", ""))
            for members in CHARACTER_CLASSES
        ]
        return concat(
            _let(F.length(array_join(words, "")), of_words),
            _let(array(classes), with_rest),
        )

    # A quick pattern takes out the commonest characters, so that the slow ones see only a few.
    uncommon = regexp_replace(text, f"[ {string.ascii_lowercase}]+", "")
    return _let(regexp_replace(uncommon, PLAIN_CHARACTERS, ""), histogram)


def _word_histogram(words: Column, bins: int) -> Column:
    """The counts of all uncommon words and of each of the ``common_words``."""
    common = col("common_words")

    def count(spelled: Column) -> Column:
        others = [
            octet_length(replace(spelled, lit(chr(place)))) for place in range(bins + 1)
        ]
        return array([size(words) - length for length in others])

    # Each word is spelled as one character, its place in the list, since strings are quicker to count in.
    spelled = array_join(
        transform(words, lambda word: char(find_in_set(word, common))), ""
    )
    return when(common.isNotNull(), _let(spelled, count))


def _count_repeated_words(words: Column, width: int) -> Column:
    """How many words lie in a window of ``width`` words that occurs more than once."""

    def window_at(start: Column) -> Column:
        phrase = concat_ws(" ", *(words[start + step] for step in range(width)))
        return struct(phrase.alias("phrase"), start.alias("start"))

    def repeated_starts(ordered: Column) -> Column:
        def has_twin(window: Column, place: Column) -> Column:
            return window.phrase.isin(
                get(ordered, place - 1).phrase, get(ordered, place + 1).phrase
            )

        return sort_array(F.filter(ordered, has_twin).start)

    def covered(starts: Column) -> Column:
        gaps = transform(starts, lambda start, place: get(starts, place + 1) - start)
        return _sum(transform(gaps, lambda gap: least(gap, lit(width))))

    windows = sort_array(transform(sequence(lit(0), size(words) - width), window_at))
    # Most texts have no two windows with the same hash, and are spared the comparison of the words.
    distinct_hashes = size(array_distinct(_window_hashes(words, width)))
    suspect = (size(words) > width) & (distinct_hashes < size(words))
    return when(suspect, _let(_let(windows, repeated_starts), covered)).otherwise(0)


def _window_hashes(words: Column, width: int) -> Column:
    """For each word, a hash of the up to ``width`` words from there on, made from those of two halves."""
    if width == 1:
        return words

    def paired(halves: Column) -> Column:
        later = F.slice(halves, width // 2 + 1, size(halves))
        return zip_with(halves, later, lambda first, second: xxhash64(first, second))

    return _let(_window_hashes(words, width - width // 2), paired)


def _reference_distributions(measured: DataFrame, rules: QualityRules) -> DataFrame:
    """``char_reference`` and ``word_reference`` of each language: median shares, scaled to sum to 1."""
    histograms = (
        measured.filter(~col("base_failed"))
        .select("lang", "char_counts", "word_counts")
        .distinct()
    )
    bins = (
        histograms.selectExpr(
            "lang",
            "stack(2, 'char', char_counts, 'word', word_counts) AS (kind, counts)",
        )
        .withColumn("total", _sum(col("counts")))
        .select("lang", "kind", "total", posexplode("counts").alias("bin", "count"))
        .groupBy("lang", "kind", "bin")
        .agg(
            expr(f"median(int({SHARE_STEPS} * try_divide(count, total))) AS share"),
            F.count("*").alias("texts"),
        )
        .filter(col("texts") >= rules.min_reference_texts)
    )

    def medians(kind: str) -> Column:
        of_kind = when(col("kind") == kind, struct("bin", "share"))
        return sort_array(collect_list(of_kind))["share"].alias(kind)

    def scaled(kind: str) -> Column:
        total = _sum(col(kind))
        return when(total > 0, transform(kind, lambda share: share / total)).alias(
            f"{kind}_reference"
        )

    references = bins.groupBy("lang").agg(medians("char"), medians("word"))
    return settle(references.select("lang", scaled("char"), scaled("word")))
