"""Quality rules for documents: a threshold table compiled into one projection of Spark SQL functions.

`measure` adds the measures, `judge` turns a rule table into a verdict. No user functions run. Everything is
computed inside the row, so nothing is shuffled, whatever the size of a source or of a group of copies.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACES = " \t\n\x0b\f\r"

# Very frequent function words of English, German, French and Spanish, and the codes of these languages.
STOP_WORDS = (
    "the of and to in is that it for was with der die und das den des nicht le la les de et un une est "
    "que en el los las por con para"
).split()
ANY_CASE = [v for w in STOP_WORDS for v in (w, w.capitalize(), w.upper())]
LANGUAGES = ("en", "de", "fr", "es")
# The first letter after the Latin ones.
OTHER_SCRIPT = "\u0370"


@dataclass(frozen=True)
class Rule:
    """Documents pass while `low <= measure <= high`; a bound of None is open."""

    name: str
    measure: str
    low: float | None = None
    high: float | None = None


BASE_RULES = (
    Rule("too_short", "n_words", low=50),
    Rule("repeated_windows", "repeat_pct", high=50),
)
RULES = (
    Rule("word_length", "chars_per_word", low=2, high=15),
    Rule("symbols", "symbols_per_word", high=0.1),
    Rule("shouting", "exclamations_per_word", high=0.2),
    Rule("stop_words", "stop_word_share", low=0.01),
    Rule("repeated_lines", "dup_line_share", high=0.5),
    Rule("repeated_text", "repeat_pct", high=30),
)


def _share(part: str, whole: str) -> str:
    return f"CASE WHEN {whole} > 0 THEN {part} / {whole} ELSE 0.0D END"


RATIOS = {
    "chars_per_word": _share("word_chars", "n_words"),
    "symbols_per_word": _share("n_symbols", "n_words"),
    "exclamations_per_word": _share("_shouts", "n_words"),
    "stop_word_share": "CASE WHEN _known THEN " + _share("_stops", "n_words") + " END",
    "dup_line_share": _share("n_dup_lines", "_n_lines"),
    "repeat_pct": "100 * " + _share("n_repeat_words", "n_words"),
}


def _let(value: Column, body) -> Column:
    """Evaluate `value` once and use it several times in `body`."""
    return F.element_at(F.transform(F.array(value), body), 1)


def _repeated_windows(words: str, mask: str) -> Column:
    """Words that lie in a 3-word window found twice or more in the text.

    Windows are compared by hash. Texts without a repeated window, the common case, stop at a hash set of the
    windows. In the others each hash gives its lowest bits to the window's position, as few as the text's
    length needs, and one sort of plain longs brings equal windows side by side: near-linear in long texts.
    """
    n, low, high = F.size(words), F.col(mask), F.bitwise_not(F.col(mask))

    def windows(h: Column) -> Column:
        two = F.zip_with(h, F.slice(h, 2, n - 2), lambda a, b: F.xxhash64(a, b))
        return F.slice(F.zip_with(two, F.slice(h, 3, n - 2), lambda a, b: F.xxhash64(a, b)), 1, n - 2)

    def covered(h: Column) -> Column:
        placed = F.sort_array(F.transform(h, lambda x, i: x.bitwiseAND(high).bitwiseOR(i.cast("long"))))

        def starts(s: Column) -> Column:
            same = F.zip_with(
                s,
                F.slice(s, 2, n),
                lambda x, y: F.when(x.bitwiseOR(low) == y.bitwiseOR(low), F.array(x.bitwiseAND(low), y.bitwiseAND(low))),
            )
            return F.array_distinct(F.flatten(F.array_compact(same)))

        return _let(
            _let(placed, starts),
            lambda s: F.size(F.array_distinct(F.concat(s, F.transform(s, lambda p: p + 1), F.transform(s, lambda p: p + 2)))),
        )

    counted = _let(
        _let(F.transform(words, lambda x: F.xxhash64(x)), windows),
        lambda h: F.when(F.size(F.array_distinct(h)) < F.size(h), covered(h)).otherwise(F.lit(0)),
    )
    return F.when(n > 3, counted).otherwise(F.lit(0))


def measure(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the measures of each whole text: n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words
    (counts) and the ratios that rules refer to.

    Words are runs of anything but ASCII white space. A NULL or empty text has no words and counts of zero.
    Columns of `docs` that carry a measure's name are replaced.

    `stop_word_share` is NULL, and no rule fails on it, where the stop words of a text's language aren't known: where
    `lang` names another one or, without `lang`, most words start in another script than Latin.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    body = F.btrim(whole, F.lit(SPACES))
    lines = F.filter(F.split(whole, "\n", -1), lambda x: F.btrim(x, F.lit(SPACES)) != "")
    d = docs.withColumn("_words", F.when(body == "", F.array().cast("array<string>")).otherwise(F.split(body, "[ \\t-\\r]+")))
    d = d.withColumns({"_lines": lines, "_mask": F.expr("shiftleft(1L, length(bin(size(_words)))) - 1")})
    language = F.col("lang") if "lang" in docs.columns else F.lit(None)
    named = F.lower(F.substring(language.cast("string"), 1, 2)).isin(*LANGUAGES)
    counts = {
        "n_words": F.size("_words"),
        "word_chars": F.length(F.array_join("_words", "")),
        "n_symbols": F.length(whole) - F.length(F.regexp_replace(whole, "[#*$%&|<>]+", "")),
        "n_dup_lines": F.size("_lines") - F.size(F.array_distinct("_lines")),
        "n_repeat_words": _repeated_windows("_words", "_mask"),
        "_shouts": F.length(whole) - F.length(F.replace(whole, F.lit("!"), F.lit(""))),
        "_stops": F.size(F.filter("_words", lambda x: x.isin(*ANY_CASE))),
        "_n_lines": F.size("_lines"),
        "_known": F.coalesce(named, 2 * F.size(F.filter("_words", lambda x: x >= OTHER_SCRIPT)) <= F.size("_words")),
    }
    # A generator of one row keeps later filters from being pushed below the measures, which would compute them twice.
    measures = F.inline(F.array(F.struct(*[c.cast("boolean" if name == "_known" else "long").alias(name) for name, c in counts.items()])))
    kept = [c for c in docs.columns if c not in counts and c not in RATIOS]
    return d.select(*kept, measures).withColumns({name: F.expr(e) for name, e in RATIOS.items()}).drop("_shouts", "_stops", "_n_lines", "_known")


def failed(rules: tuple[Rule, ...]) -> Column:
    """Names of the rules that a measured document fails, in table order."""

    def fails(r: Rule) -> Column:
        c = F.col(r.measure)
        bounds = [c < r.low] if r.low is not None else []
        bounds += [c > r.high] if r.high is not None else []
        return reduce(lambda a, b: a | b, bounds, F.lit(False))

    return F.array_compact(F.array(*[F.when(fails(r), F.lit(r.name)) for r in rules]))


def judge(docs: DataFrame, rules: tuple[Rule, ...] = RULES, base: tuple[Rule, ...] = BASE_RULES) -> DataFrame:
    """Documents with their measures, `base_failed`, `failed_rules` and `kept` (no rule of either table fails)."""
    d = measure(docs).withColumns({"base_failed": F.size(failed(base)) > 0, "failed_rules": failed(base + rules)})
    return d.withColumn("kept", F.size("failed_rules") == 0)


def document_quality(spark, sf_dir: str) -> DataFrame:
    """Quality measures and verdict of every document."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text", "lang")
    return judge(docs).drop("text", "lang")
