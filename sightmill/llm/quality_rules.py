"""Rule-based quality filtering: drop failing lines, then filter documents by the fraction removed.

All rules are row-level Spark SQL expressions, so they need no Python UDFs and no shuffle.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    col,
    concat_ws,
    flatten,
    get,
    greatest,
    length,
    lit,
    regexp_count,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from sightmill.llm.batches import expand_struct, make_struct
from sightmill.llm.words import sanitize_text, split_words

SYMBOLS = "#*$%&|<>"
MENU_SEPARATORS = "|»›•·"

_SENTENCE_END = r"""[.!?…؟।]["'”’»)\]]*+(?:\s|$)|[。！？]"""
# Matches lines that consist only of a site navigation link.
_MENU_ENTRY = (
    r"(?i)^\W*+(?:about us|back to top|click here|contact us|home|log ?in|log ?out|menu|next page"
    r"|previous page|read more|search|share this|sign in|sign up|skip to content|subscribe)\W*+$"
)
# Lowercase phrases found in legal and technical notices.
_BOILERPLATE_PHRASES = (
    "©",
    "all rights reserved",
    "cookie policy",
    "enable javascript",
    "licensed under",
    "lorem ipsum",
    "privacy policy",
    "released under the",
    "terms of service",
    "terms of use",
    "use cookies",
    "uses cookies",
)


@dataclass(frozen=True)
class QualityRules:
    """Line-level and document-level quality thresholds."""

    max_symbols_per_word: float = 0.5
    max_shouts_per_word: float = 0.25
    max_separators_per_word: float = 0.15
    max_stutters_per_word: float = 0.35
    # Longer lines are treated as prose even if they contain a boilerplate phrase.
    max_notice_words: int = 30

    min_words: int = 50
    max_repeat_percent: int = 50
    max_lost_share: float = 0.5


def apply_quality_rules(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Compute quality metrics on the full ``text`` and clean it, adding these columns:

    - ``n_words``, ``word_chars`` (code points in words) and ``n_symbols`` (from ``SYMBOLS``);
    - ``n_dup_lines``: number of non-blank lines that duplicate an earlier line;
    - ``n_repeat_words``: number of words covered by a trigram that occurs more than once;
    - ``base_failed``: whether the text is too short or too repetitive before cleaning;
    - ``clean_text``: the text with failing lines removed; blank lines are preserved;
    - ``broken_rules``: which of ``navigation``, ``boilerplate``, ``punctuation`` and ``stutter``
      removed a line, and ``lost_share``: the fraction of ``word_chars`` removed;
    - ``kept``: true unless ``base_failed`` is set or ``lost_share`` exceeds its threshold.

    Null text is treated as empty: its counts are 0 and ``kept`` is false. Rows are evaluated
    independently, so duplicates remain and get equal results. Existing output columns are overwritten.
    """
    lines = transform(
        split(sanitize_text(), "\n"), lambda line: _evaluate_line(line, rules)
    )
    return expand_struct(
        docs, _let(lines, lambda evaluated: _evaluate_document(evaluated, rules))
    )


def keep_clean_documents(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the documents that pass the rules, with their original columns and cleaned ``text``."""
    nested_df = docs.select("text", struct("*").alias("row"))
    valid_df = apply_quality_rules(nested_df, rules).filter("kept")
    cleaned_row = col("row").withField("text", col("clean_text"))
    return valid_df.select(cleaned_row.alias("row")).select("row.*")


def _evaluate_line(line: Column, rules: QualityRules) -> Column:
    """Return a struct of the line, its words, its counts and the first rule it violates."""

    def apply_line_rules(line_stats: Column) -> Column:
        words = line_stats["words"]
        n_symbols = line_stats["n_symbols"]
        n_words = size(words)
        is_short = n_words <= rules.max_notice_words

        def exceeds_limit(count: Column, max_per_word: float) -> Column:
            return count > greatest(lit(1), max_per_word * n_words)

        is_nav_bar = exceeds_limit(
            _count_matching_chars(line, MENU_SEPARATORS), rules.max_separators_per_word
        )
        is_navigation = is_nav_bar | (is_short & line.rlike(_MENU_ENTRY))
        is_boilerplate = is_short & line.rlike(f"(?i){'|'.join(_BOILERPLATE_PHRASES)}")
        has_bad_punctuation = (
            ~line.rlike(_SENTENCE_END)
            | exceeds_limit(n_symbols, rules.max_symbols_per_word)
            | exceeds_limit(
                regexp_count(line, lit("[!?]{2,}")), rules.max_shouts_per_word
            )
        )
        violated_rule = (
            when(n_words == 0, None)
            .when(is_navigation, "navigation")
            .when(is_boilerplate, "boilerplate")
            .when(has_bad_punctuation, "punctuation")
            .when(
                exceeds_limit(
                    _count_adjacent_duplicates(words), rules.max_stutters_per_word
                ),
                "stutter",
            )
        )
        word_chars = length(concat_ws("", words))
        return make_struct(
            line=line,
            words=words,
            word_chars=word_chars,
            n_symbols=n_symbols,
            rule=violated_rule,
        )

    return _let(
        make_struct(
            words=split_words(line), n_symbols=_count_matching_chars(line, SYMBOLS)
        ),
        apply_line_rules,
    )


def _evaluate_document(lines: Column, rules: QualityRules) -> Column:
    nonblank_lines = F.filter(lines, lambda line: line["word_chars"] > 0)["line"]
    removed_lines = F.filter(lines, lambda line: line["rule"].isNotNull())
    valid_lines = F.filter(lines, lambda line: line["rule"].isNull())
    counts = {
        "n_words": _array_sum(lines, lambda line: size(line["words"])),
        "word_chars": _array_sum(lines, lambda line: line["word_chars"]),
        "n_symbols": _array_sum(lines, lambda line: line["n_symbols"]),
        "n_dup_lines": (
            size(nonblank_lines) - size(array_distinct(nonblank_lines))
        ).cast("bigint"),
        "n_repeat_words": _let(
            flatten(lines["words"]), _count_duplicate_trigram_words
        ).cast("bigint"),
    }

    def apply_document_rules(doc_stats: Column) -> Column:
        n_words = doc_stats["n_words"]
        is_repetitive = (
            100 * doc_stats["n_repeat_words"] > rules.max_repeat_percent * n_words
        )
        base_failed = (n_words < rules.min_words) | is_repetitive
        removed_fraction = doc_stats["lost_chars"] / greatest(
            doc_stats["word_chars"], lit(1)
        )
        return make_struct(
            **{name: doc_stats[name] for name in counts},
            base_failed=base_failed,
            clean_text=array_join(valid_lines["line"], "\n"),
            broken_rules=sort_array(array_distinct(removed_lines["rule"])),
            lost_share=removed_fraction,
            kept=~base_failed & (removed_fraction <= rules.max_lost_share),
        )

    removed_chars = _array_sum(removed_lines, lambda line: line["word_chars"])
    return _let(make_struct(**counts, lost_chars=removed_chars), apply_document_rules)


def _count_duplicate_trigram_words(words: Column) -> Column:
    """Count the words covered by duplicate trigrams.

    Candidates are found cheaply by sorting trigram hashes packed into integers with their start
    positions. Only those candidates are then sorted and compared as strings.
    """

    def get_trigram(start: Column) -> list[Column]:
        return [words[start], words[start + 1], words[start + 2]]

    def pack_trigram(start: Column) -> Column:
        return shiftleft(F.hash(*get_trigram(start)).cast("bigint"), 32) + start

    def unpack_trigram(packed: Column) -> Column:
        start = packed.bitwiseAND(2**31 - 1).cast("int")
        return make_struct(window=concat_ws(" ", *get_trigram(start)), start=start)

    starts = sequence(lit(0), size(words) - 3)
    candidates = _filter_duplicated_items(
        transform(starts, pack_trigram), lambda packed: shiftright(packed, 32)
    )
    duplicates = _filter_duplicated_items(
        transform(candidates, unpack_trigram), lambda trigram: trigram["window"]
    )
    positions = transform(
        duplicates["start"], lambda start: array(start, start + 1, start + 2)
    )
    return when(size(words) < 4, 0).otherwise(size(array_distinct(flatten(positions))))


def _filter_duplicated_items(items: Column, key: Callable[[Column], Column]) -> Column:
    """Return the items whose ``key`` occurs more than once. Items must sort by ``key`` first."""

    def filter_sorted(sorted_items: Column) -> Column:
        def is_duplicate(item: Column, i: Column) -> Column:
            return key(item).isin(
                key(get(sorted_items, i - 1)), key(get(sorted_items, i + 1))
            )

        return F.filter(sorted_items, is_duplicate)

    return _let(sort_array(items), filter_sorted)


def _count_adjacent_duplicates(words: Column) -> Column:
    return size(F.filter(words, lambda word, i: word == get(words, i + 1)))


def _count_matching_chars(text: Column, characters: str) -> Column:
    """Count occurrences of ``characters``. Most lines have none, so a substring check skips the regex."""
    has_any = reduce(or_, map(text.contains, characters))
    return when(has_any, regexp_count(text, lit(f"[{characters}]"))).otherwise(0)


def _array_sum(items: Column, value_fn: Callable[[Column], Column]) -> Column:
    return aggregate(
        items, lit(0).cast("bigint"), lambda acc, item: acc + value_fn(item)
    )


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` uses it inside a loop."""
    return transform(array(value), lambda bound: body(bound))[0]
