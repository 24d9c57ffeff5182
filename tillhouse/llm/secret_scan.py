"""Detect credentials in text with broad regexes, then filter false positives with a random forest.

The forest is trained with Spark ML on a bounded sample of labelled findings and compiled to SQL
expressions, so scanning uses only built-in functions.
"""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.llm.documents import DOC_KEY, doc_key_columns, stored, text_or_empty

_TOKEN_CHAR = r"[A-Za-z0-9+/_-]"
_SECRET_PATTERNS = "|".join(
    (
        # The body of a private key.
        r"(?<=PRIVATE KEY-----\n)[A-Za-z0-9+/=\n]{39,}[A-Za-z0-9+/=]",
        # The password in a URL.
        r"""(?<=:)[^\s:/@"']{6,}+(?=@[a-z])""",
        # The value in an assignment or key-value pair.
        r"""(?<=[:=] ?["']?)[^\s"'/=:,;<>][^\s"',;<>]{7,}+""",
        # A long token that is not a plain word.
        rf"(?={_TOKEN_CHAR}{{16}})(?={_TOKEN_CHAR}*?(?:[0-9]|[a-z][A-Z])){_TOKEN_CHAR}++"
        rf"(?:\.{_TOKEN_CHAR}{{10,}}+){{0,2}}(?:==?(?![^\s\"',;.]))?",
    )
)
# Every pattern starts at a token boundary with no space in the next eight characters. Checking
# that first skips the lookbehinds at most positions.
CANDIDATE_PATTERN = rf"(?<!{_TOKEN_CHAR})(?=[^ ]{{8}})(?:{_SECRET_PATTERNS})"
CONTEXT_CHARS, NEIGHBOURS = 60, 3
WORD_LENGTHS = range(3, 11)

# Common placeholder words, added to the dictionary regardless of the corpus language.
PLACEHOLDER_WORDS = (
    "access",
    "api",
    "change",
    "changeme",
    "default",
    "dummy",
    "env",
    "example",
    "fake",
    "here",
    "insert",
    "key",
    "password",
    "placeholder",
    "redacted",
    "replace",
    "sample",
    "secret",
    "test",
    "todo",
    "token",
    "value",
    "xxx",
    "your",
)

_CONTEXT_FIELDS = ("path", "before", "after")
_MAX_CUES, _MIN_CUE_COUNT = 600, 15


@dataclass(frozen=True)
class SecretFilter:
    """A fitted false-positive filter. It holds only strings, so it can be serialised as JSON."""

    dictionary: Sequence[str]
    # Keywords from the path or surrounding text, as "field:word", that make a secret more likely
    # (`alarming`) or less likely (`calming`).
    alarming: Sequence[str]
    calming: Sequence[str]
    # Each tree's prediction (0 or 1) as a SQL expression over the feature columns.
    trees: Sequence[str] = ()


def scan_secrets(
    docs: DataFrame,
    model: SecretFilter,
    path_column: str | None = "source",
    threshold: float = 0.5,
) -> DataFrame:
    """Run `find_candidates`, adding `score` (fraction of positive tree votes) and `is_secret`."""
    candidates = find_candidates(docs, path_column)
    votes = F.array(*[F.expr(tree) for tree in model.trees])
    score = F.aggregate(votes, F.lit(0), lambda total, vote: total + vote) / len(
        model.trees
    )
    # Use a generator so each feature is evaluated once, however many tree nodes reference it.
    with_features = candidates.select("*", F.inline(F.array(_build_features(model))))
    scored = with_features.select(*candidates.columns, score.alias("score"))
    return scored.withColumn("is_secret", F.col("score") >= threshold)


def find_candidates(docs: DataFrame, path_column: str | None = "source") -> DataFrame:
    """Extract all candidate credentials from each full text. Label these to fit a filter.

    Returns `doc_id`, `path`, `start` (zero-based character offset), `value`, and the context
    `before` and `after` it. Null or empty texts have no candidates, and a null path is treated as
    empty. Rows are deduplicated on ID, path and text; null IDs are preserved. Other columns are
    ignored, and empty input gives empty output. Only candidates are shuffled, never full texts.
    """
    path = (
        F.coalesce(F.col(path_column).cast("string"), F.lit(""))
        if path_column
        else F.lit("")
    )
    matches = F.struct(
        F.regexp_extract_all(text_or_empty(), F.lit(CANDIDATE_PATTERN), 0).alias(
            "found"
        )
    )
    key_columns = ["doc_id", *DOC_KEY, "path"]
    # A text alternates between unmatched gaps and matches, and always ends with a gap.
    parts = F.arrays_zip(
        F.split("text", CANDIDATE_PATTERN).alias("gap"), F.col("found")
    )
    gap = F.col("part.gap")
    value = F.col("part.found")
    segments = (
        docs.select(
            "doc_id",
            *doc_key_columns(),
            path.alias("path"),
            "text",
            F.inline(F.array(matches)),
        )
        .filter(F.size("found") > 0)
        .select(*key_columns, F.posexplode(parts).alias("number", "part"))
        .select(
            *key_columns,
            "number",
            value.alias("value"),
            (F.length(gap) + F.length(value)).alias("advance"),
            F.left(gap, F.lit(CONTEXT_CHARS)).alias("head"),
            F.right(gap, F.lit(CONTEXT_CHARS)).alias("tail"),
        )
        .distinct()
    )
    window = Window.partitionBy(key_columns).orderBy("number")
    before = F.concat_ws(
        "", F.lag("tail").over(window), F.lag("value").over(window), "tail"
    )
    return segments.select(
        "doc_id",
        "path",
        (F.sum("advance").over(window) - F.length("value")).alias("start"),
        "value",
        F.right(before, F.lit(CONTEXT_CHARS)).alias("before"),
        F.lead("head").over(window).alias("after"),
    ).filter(F.col("value").isNotNull())


def build_corpus_dictionary(docs: DataFrame, size: int = 2000) -> list[str]:
    """Return the top `size` words of 3 to 10 ASCII letters in the corpus, most frequent first."""
    quantifier = f"{{{WORD_LENGTHS[0]},{WORD_LENGTHS[-1]}}}"
    words = F.regexp_extract_all(text_or_empty(), F.lit(r"\p{L}+"), 0)
    counts = docs.select(F.explode(words).alias("word")).groupBy("word").count()
    ranked_words = (
        counts.filter(F.col("word").rlike(f"^[A-Za-z]{quantifier}$"))
        .groupBy(F.lower("word").alias("word"))
        .agg(F.sum("count").alias("count"))
        .orderBy(F.desc("count"), "word")
    )
    return [row.word for row in ranked_words.take(size)]


def fit_secret_filter(
    findings: DataFrame,
    dictionary: Sequence[str] = (),
    max_findings: int = 100_000,
    n_trees: int = 25,
    max_depth: int = 8,
) -> SecretFilter:
    """Fit on candidates (`value`, `path`, `before`, `after`) with a boolean `is_secret` label.

    Uses at most `max_findings` distinct findings, sampled by hash. Findings with no label or value
    are dropped, and the rest must include both classes.
    """
    labelled = findings.filter(
        F.col("is_secret").isNotNull() & (F.length("value") > 0)
    ).select(
        "value",
        *[
            F.coalesce(F.col(field), F.lit("")).alias(field)
            for field in _CONTEXT_FIELDS
        ],
        F.col("is_secret").cast("double").alias("label"),
    )
    sample = stored(
        labelled.distinct().orderBy(F.xxhash64(*labelled.columns)).limit(max_findings)
    )
    base_rate = sample.agg(F.avg("label")).first()[0]
    if base_rate in (None, 0, 1):
        raise ValueError("the findings must hold both secrets and false alarms")
    model = SecretFilter(
        sorted({*dictionary, *PLACEHOLDER_WORDS}),
        *_select_context_keywords(sample, base_rate),
    )
    training_df = stored(
        sample.select("label", F.inline(F.array(_build_features(model))))
    )
    feature_names = training_df.columns[1:]
    vectors = VectorAssembler(inputCols=feature_names, outputCol="features").transform(
        training_df
    )
    forest = RandomForestClassifier(numTrees=n_trees, maxDepth=max_depth, seed=1).fit(
        vectors
    )
    tree_dumps = (iter(tree.toDebugString.splitlines()[1:]) for tree in forest.trees)
    return replace(
        model, trees=[_tree_to_sql(lines, feature_names) for lines in tree_dumps]
    )


def _select_context_keywords(
    sample: DataFrame, base_rate: float
) -> tuple[list[str], list[str]]:
    """Return the frequent context words that indicate secrets and false positives, respectively.

    A word qualifies if its positive rate is at least a third of the way from `base_rate` to 1 or 0.
    """
    keywords = F.explode(
        F.array_distinct(F.concat(*map(_extract_context_words, _CONTEXT_FIELDS)))
    )
    keyword_stats = (
        sample.select(keywords.alias("cue"), "label")
        .groupBy("cue")
        .agg(F.count("*").alias("findings"), F.avg("label").alias("share"))
        .filter(F.col("findings") >= _MIN_CUE_COUNT)
        .orderBy(F.desc("findings"), "cue")
        .take(_MAX_CUES)
    )
    return (
        [row.cue for row in keyword_stats if 3 * row.share >= 2 * base_rate + 1],
        [row.cue for row in keyword_stats if 3 * row.share <= 2 * base_rate],
    )


def _extract_context_words(field: str) -> Column:
    """Extract the words in the path, or those nearest the value, splitting camelCase."""
    words = F.regexp_extract_all(
        field, F.lit(r"\p{Lu}?\p{Ll}+|\p{Lu}+(?!\p{Ll})|\p{Lo}+"), 0
    )
    if field != "path":
        words = F.slice(F.reverse(words) if field == "before" else words, 1, NEIGHBOURS)
    return F.transform(words, lambda word: F.concat(F.lit(f"{field}:"), F.lower(word)))


def _build_features(model: SecretFilter) -> Column:
    value, length = F.col("value"), F.length("value")

    def match_ratio(pattern: str) -> Column:
        return F.regexp_count(value, F.lit(pattern)) / length

    def count_keywords(field: str, keywords: Sequence[str]) -> Column:
        field_keywords = [
            keyword for keyword in keywords if keyword.startswith(f"{field}:")
        ]
        return F.size(
            F.filter(
                _extract_context_words(field), lambda word: word.isin(field_keywords)
            )
        )

    features = {
        "length": length,
        "class_transitions": match_ratio(
            r"[a-z](?=[^a-z])|[A-Z](?=[^A-Z])|[0-9](?=[^0-9])"
        ),
        "digit_transitions": match_ratio(r"[A-Za-z](?=[0-9])|[0-9](?=[A-Za-z])"),
        "case_transitions": match_ratio(r"[a-z](?=[A-Z])"),
        "vowel_transitions": match_ratio(r"(?i)[aeiou](?=[a-z&&[^aeiou]])"),
        "same_transitions": match_ratio(r"(.)(?=\1)"),
        "digits": match_ratio(r"[0-9]"),
        "hex_digits": match_ratio(r"[0-9A-Fa-f]"),
        "separators": match_ratio(r"[^A-Za-z0-9]"),
        "dictionary_coverage": _count_dictionary_chars(value, model.dictionary)
        / length,
        "assigned": F.col("before").rlike(r"""[:=] ?["']?\z"""),
    }
    for field in _CONTEXT_FIELDS:
        features[f"alarming_{field}"] = count_keywords(field, model.alarming)
        features[f"calming_{field}"] = count_keywords(field, model.calming)
    return F.struct(
        *[column.cast("double").alias(name) for name, column in features.items()]
    )


def _count_dictionary_chars(value: Column, dictionary: Sequence[str]) -> Column:
    """Count the characters of `value` covered by at least one `dictionary` word."""

    def longest_match_length(substring: Column) -> Column:
        prefixes = F.transform(
            F.lit(list(WORD_LENGTHS)), lambda size: F.left(substring, size)
        )
        words = F.filter(prefixes, lambda prefix: prefix.isin(list(dictionary)))
        return F.coalesce(F.length(F.try_element_at(words, F.lit(-1))), F.lit(0))

    def make_state(covered: Column, remaining: Column) -> Column:
        return F.struct(covered.alias("covered"), remaining.alias("reach"))

    def update_state(acc: Column, word_length: Column) -> Column:
        remaining = F.greatest(acc["reach"] - 1, word_length)
        return make_state(acc["covered"] + (remaining > 0).cast("int"), remaining)

    lookahead = F.lit(f"(?s)(?=(.{{1,{WORD_LENGTHS[-1]}}}))")
    lengths = F.transform(
        F.regexp_extract_all(F.lower(value), lookahead, 1), longest_match_length
    )
    return F.aggregate(lengths, make_state(F.lit(0), F.lit(0)), update_state)["covered"]


def _tree_to_sql(lines: Iterator[str], feature_names: Sequence[str]) -> str:
    """Convert a Spark ML tree dump (depth-first "If", "Else" and "Predict" lines) to SQL."""
    line = next(lines).strip()
    if line.startswith("Predict:"):
        return str(round(float(line.removeprefix("Predict:"))))
    feature, threshold = re.fullmatch(r"If \(feature (\d+) <= (\S+)\)", line).groups()
    left_sql = _tree_to_sql(lines, feature_names)
    next(lines)
    return f"if(`{feature_names[int(feature)]}` <= {threshold}D, {left_sql}, {_tree_to_sql(lines, feature_names)})"
