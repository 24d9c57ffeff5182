"""Quality filtering: evaluate each line, remove those that fail, then evaluate the document.

Runs as a single projection of built-in functions, with no shuffle or Python UDFs.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.documents import let, text_or_empty

WORD = r"[^\x20\x09-\x0D]+"
SYMBOL = r"[#*$%&|<>]"
REPEAT_WINDOW = 5

# Sentence-ending punctuation in Latin, CJK, Indic, Arabic, Armenian and Ethiopic scripts.
SENTENCE_END = r"""[.!?…]["'”’»)\]]{0,3}(?:\s|$)|[。！？।؟۔։።]"""
# Two or more consecutive emphatic or decorative punctuation characters.
NOISE = r"[!?#*$%&~^=+@]{2,}"
MENU_SEPARATOR = r"\s[|»›>·•/]\s"

# Common navigation labels, and boilerplate phrases from legal and technical notices.
MENU_ENTRIES = (
    "about us",
    "back to top",
    "contact",
    "contact us",
    "home",
    "log in",
    "menu",
    "next",
    "next page",
    "previous",
    "previous page",
    "read more",
    "search",
    "share",
    "sign in",
    "sign up",
    "sitemap",
    "skip to content",
    "skip to main content",
)
NOTICE_PHRASES = (
    "accept cookies",
    "all rights reserved",
    "alle rechte vorbehalten",
    "cookie policy",
    "enable javascript",
    "javascript is disabled",
    "licensed under",
    "lorem ipsum",
    "privacy policy",
    "subscribe to our newsletter",
    "terms of service",
    "terms of use",
    "todos los derechos reservados",
    "tous droits réservés",
    "use cookies",
    "uses cookies",
    "©",
)


@dataclass(frozen=True)
class QualityRules:
    """Line and document quality thresholds. Percentages are integers and are compared exactly."""

    # A line with two or more separators is a menu if its entries average at most this many words.
    menu_entry_words: int = 3
    # Longer lines are treated as prose, even if they contain one of the `notice_phrases`.
    notice_chars: int = 200
    max_noisy_words_percent: int = 25
    menu_entries: tuple[str, ...] = MENU_ENTRIES
    notice_phrases: tuple[str, ...] = NOTICE_PHRASES

    min_words: int = 10
    max_repeat_percent: int = 20
    max_loss_percent: int = 50


def clean_documents(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Add the cleaned text, quality flags and underlying metrics to `docs`.

    A line fails as `navigation` (a menu entry, or short entries between separators), `boilerplate`
    (a short notice) or `punctuation` (no sentence terminator, or too many runs of noisy
    punctuation). Blank lines are kept. Adds these columns, replacing any of the same name:

    - `clean_text`, and `removed_lines` with the zero-based `line` and the `rule` of each failure;
    - metrics of the original text: `n_words` (split on ASCII whitespace), `word_chars`,
      `n_symbols`, `n_dup_lines` (non-blank duplicates of an earlier line) and `n_repeat_words`
      (words covered by a 5-gram that occurs more than once);
    - `base_failed`: the text has too few words or too many repeated words;
    - `kept`: the base checks pass and cleaning removed at most `max_loss_percent` of characters.

    Null text is treated as empty and fails the base checks. Each row is evaluated independently, in
    O(n log n) time in its length, so ids and duplicate rows have no effect. Empty input returns an
    empty result.
    """
    # A generator computes the struct once, however many of its fields are used or filtered on.
    evaluated = docs.select(
        F.struct("*").alias("row"),
        F.inline(F.array(_evaluate_quality(text_or_empty(), rules))),
    )
    row = F.col("row")
    for name in evaluated.columns[1:]:
        row = row.withField(name, F.col(name))
    return evaluated.select(row.alias("row")).select("row.*")


def first_failed_rule(line: Column, rules: QualityRules) -> Column:
    """Return the name of the first rule that `line` fails, or null if it passes them all."""

    def evaluate_rules(n_words: Column) -> Column:
        is_menu = let(
            F.regexp_count(line, F.lit(MENU_SEPARATOR)),
            lambda n_seps: (n_seps >= 2)
            & (n_words - n_seps <= rules.menu_entry_words * (n_seps + 1)),
        )
        is_short = F.length(line) <= rules.notice_chars
        normalized = F.regexp_replace(F.lower(line), r"^\P{L}+|\P{L}+$", "")
        is_menu_entry = is_short & normalized.isin(*rules.menu_entries)
        is_notice = is_short & let(
            F.lower(line),
            lambda lower: F.exists(
                F.lit(list(rules.notice_phrases)), lambda p: lower.contains(p)
            ),
        )
        n_noisy_words = F.regexp_count(line, F.lit(NOISE)).cast("long")
        is_noisy = 100 * n_noisy_words > rules.max_noisy_words_percent * n_words
        return (
            F.when(n_words == 0, None)
            .when(is_menu | is_menu_entry, "navigation")
            .when(is_notice, "boilerplate")
            .when(~line.rlike(SENTENCE_END) | is_noisy, "punctuation")
        )

    return let(F.regexp_count(line, F.lit(WORD)).cast("long"), evaluate_rules)


def _evaluate_quality(text: Column, rules: QualityRules) -> Column:
    def add_quality_flags(result: Column) -> Column:
        metrics = result["measures"]
        cleaned = result["cleaned"]
        n_words = metrics["n_words"]
        length = F.length(text).cast("long")
        base_failed = (n_words < rules.min_words) | (
            100 * metrics["n_repeat_words"] > rules.max_repeat_percent * n_words
        )
        removed_chars = length - F.length(cleaned["clean_text"])
        return (
            metrics.withField("base_failed", base_failed)
            .withField(
                "kept",
                ~base_failed & (100 * removed_chars <= rules.max_loss_percent * length),
            )
            .withField("removed_lines", cleaned["removed_lines"])
            .withField("clean_text", cleaned["clean_text"])
        )

    def measure_and_clean(lines: Column) -> Column:
        words = F.regexp_extract_all(text, F.lit(WORD), 0)
        failures = F.transform(lines, lambda line: first_failed_rule(line, rules))
        return F.struct(
            let(words, lambda words: _compute_metrics(text, lines, words)).alias(
                "measures"
            ),
            let(failures, lambda failures: _remove_failed_lines(lines, failures)).alias(
                "cleaned"
            ),
        )

    return let(let(F.split(text, "\n"), measure_and_clean), add_quality_flags)


def _remove_failed_lines(lines: Column, failures: Column) -> Column:
    line_results = F.transform(
        failures, lambda rule, i: F.struct(i.alias("line"), rule.alias("rule"))
    )
    valid_lines = F.filter(lines, lambda _, i: failures[i].isNull())
    return F.struct(
        F.filter(line_results, lambda line: line["rule"].isNotNull()).alias(
            "removed_lines"
        ),
        F.array_join(valid_lines, "\n").alias("clean_text"),
    )


def _compute_metrics(text: Column, lines: Column, words: Column) -> Column:
    counts = {
        "n_words": F.size(words),
        "word_chars": F.length(F.array_join(words, "")),
        "n_symbols": F.regexp_count(text, F.lit(SYMBOL)),
        "n_dup_lines": let(
            F.filter(lines, lambda line: line.rlike(WORD)), _count_duplicates
        ),
        "n_repeat_words": F.when(
            F.size(words) > REPEAT_WINDOW, _count_repeated_words(words)
        ).otherwise(0),
    }
    return F.struct(*[count.cast("long").alias(name) for name, count in counts.items()])


def _count_duplicates(values: Column) -> Column:
    return F.size(values) - F.size(F.array_distinct(values))


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by a repeated 5-gram. Requires more than five `words`."""

    def attach_position(ngram: Column, i: Column) -> Column:
        return F.struct(ngram.alias("window"), i.alias("start"))

    def find_repeated_starts(sorted_ngrams: Column) -> Column:
        def has_duplicate(ngram: Column, i: Column) -> Column:
            before = F.get(sorted_ngrams, i - 1)
            after = F.get(sorted_ngrams, i + 1)
            return (ngram["window"] == before["window"]) | (
                ngram["window"] == after["window"]
            )

        return F.sort_array(F.filter(sorted_ngrams, has_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        lengths = F.transform(
            starts,
            lambda start, i: F.least(
                F.get(starts, i + 1) - start, F.lit(REPEAT_WINDOW)
            ),
        )
        return F.aggregate(lengths, F.lit(0), lambda total, length: total + length)

    def count_from_ngrams(ngrams: Column) -> Column:
        starts = let(
            F.sort_array(F.transform(ngrams, attach_position)), find_repeated_starts
        )
        return F.when(_count_duplicates(ngrams) == 0, 0).otherwise(
            let(starts, count_covered_words)
        )

    ngrams = F.transform(
        F.sequence(F.lit(1), F.size(words) - REPEAT_WINDOW + 1),
        lambda start: F.array_join(F.slice(words, start, REPEAT_WINDOW), " "),
    )
    return let(ngrams, count_from_ngrams)
