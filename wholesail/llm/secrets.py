"""Secrets in texts: known forms, and tokens that look random.

Three known forms are found by pattern: assignments to a secret's usual names, access keys and
long hexadecimal runs. Every other long token is put through a battery of randomness tests in
the alphabet of its encoding, inferred from its symbols (decimal, hexadecimal, base 32, 36, 62
or 64, or letters alone): chi-squared uniformity over classes of symbols, the number of runs
above and below the middle of the alphabet, the correlation of neighbours and, where words
could look alike, how common the letters are. Ordinary words, names and paths fail at least one. As a text holds many tokens and long ones are judged
more surely than short ones, tokens are ruled out at a weighted false-discovery rate, with
weights in proportion to their length; those that stay are reported.

Everything is a Spark expression, evaluated where the text lies.

Defined results: a null or empty text has no spans; an empty table gives no rows; the input's
other columns are kept as they are, and only ``secret_spans`` is added.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Order tells ties apart: spans sort by start, then by this order.
KINDS = ("assign", "access", "hex", "random")
ASSIGN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ASSIGN_VALUE_LENGTH = 6
ACCESS = r"AKIA[A-Z0-9]{16,}"
HEX = r"[0-9a-f]{24,}"
TOKEN = r"[A-Za-z0-9+/_-]{20,}=*"
FALSE_DISCOVERY_RATE = 0.01
MASK = "[SECRET]"

DIGITS = "0123456789"
LETTERS = "eainrstolducmpghbfvkwzyqjx"  # the most common ones of European languages first
# Of random letters: mean and spread of a letter's place in LETTERS, share and spread of the
# changes between vowel and consonant, and the spread of the sum of both scores (correlation 0.46).
RANK_MEAN, RANK_SPREAD = 13.5, 7.5
TURN_SHARE, TURN_SPREAD = 2 * 5 * 21 / 26**2, 0.576
BOTH_SPREAD = 1.71
CASES = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"
# From the smallest: pattern, symbols, where their second and third class begin, their number,
# and whether words can look alike. The few signs of base 64 are in no class.
ALPHABETS = (
    ("[0-9]*", DIGITS, (3, 7), 10, False),
    ("[0-9a-f]+", DIGITS + "abcdef", (10, 13), 16, False),
    ("[a-z]+", LETTERS, (9, 18), 26, True),
    ("[a-z2-7]+", LETTERS + "234567", (13, 26), 32, True),
    ("[a-z0-9]+", LETTERS + DIGITS, (13, 26), 36, True),
    ("[A-Za-z]+", CASES, (13, 26), 52, True),
    (".+", DIGITS + CASES + "+/-_", (10, 36), 62, False),
)


def pattern_spans(text: Column, kind: int, pattern: str, value_group: int = 0, least: int = 1) -> Column:
    """Spans of the leftmost non-overlapping matches whose ``value_group`` has ``least``
    characters or more. Matches and the texts between them add up to their places."""
    matches = F.arrays_zip(F.split(text, pattern, -1).alias("before"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("match"),
                           F.regexp_extract_all(text, F.lit(pattern), F.lit(value_group)).alias("value"))
    empty = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,kind:int,end:int,value:string>>").alias("spans"))

    def add(done: Column, m: Column) -> Column:
        start = done["at"] + F.length(m["before"])
        end = start + F.coalesce(F.length(m["match"]), F.lit(0))
        span = F.struct(start.alias("start"), F.lit(kind).alias("kind"), end.alias("end"), m["value"].alias("value"))
        kept = F.coalesce(F.length(m["value"]) >= least, F.lit(False))
        return F.struct(end.alias("at"), F.when(kept, F.concat(done["spans"], F.array(span))).otherwise(done["spans"]).alias("spans"))

    # Most texts hold no match: one search tells, and nothing is split.
    return F.when(text.rlike(pattern), F.aggregate(matches, empty, add)["spans"]).otherwise(empty["spans"])


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value computed a single time however often it is used."""
    return F.transform(F.array(value), use)[0]


def upper_tail(z: Column) -> Column:
    """The normal distribution's upper tail, by its logistic approximation."""
    return once(z, lambda z: 1 / (1 + F.exp(F.least(1.5976 * z + 0.070566 * z * z * z, F.lit(700.0)))))


def count_between(codes: Column, low: Column, high: Column) -> Column:
    return F.size(F.filter(codes, lambda c: (c >= low) & (c < high)))


def alphabet_of(symbols: Column) -> Column:
    """The smallest of ``ALPHABETS`` that holds all the symbols of a token."""
    def described(letters: str, edges: tuple[int, int], size: int, words: bool) -> Column:
        return F.struct(F.lit(letters).alias("letters"), F.lit(float(edges[0])).alias("first"), F.lit(float(edges[1])).alias("second"),
                        F.lit(float(size)).alias("size"), F.lit(words).alias("words"))

    return F.coalesce(*(F.when(symbols.rlike(f"^{pattern}$"), described(*rest)) for pattern, *rest in ALPHABETS))


def randomness(token: Column) -> Column:
    """How well a token agrees with uniformly random symbols of its encoding: the smallest of
    three p-values, corrected for their number, or that of its likeness to words. A random token that happens to fit a smaller
    alphabet than its own is uniform in that one too."""
    bare = F.rtrim(token, F.lit("="))
    # Encodings in a single case are the same in either.
    plain = F.when(bare == F.upper(bare), F.lower(bare)).otherwise(bare)

    def uniformity(codes: Column, n: Column, of: Column) -> Column:
        """Chi-squared over the alphabet's three classes of symbols."""
        total = F.lit(0.0)
        for low, high in ((F.lit(0.0), of["first"]), (of["first"], of["second"]), (of["second"], of["size"])):
            expected = n * (high - low) / of["size"]
            seen = count_between(codes, low, high)
            total = total + (seen - expected) * (seen - expected) / expected
        return F.exp(-total / 2)  # two degrees of freedom

    def runs(high: Column, n: Column) -> Column:
        ones = F.aggregate(high, F.lit(0), lambda a, b: a + b).cast("double")
        changes = F.aggregate(F.zip_with(F.slice(high, 2, F.size(high)), F.slice(high, 1, F.size(high) - 1), lambda a, b: (a != b).cast("int")),
                              F.lit(0), lambda a, b: a + b)

        def tail(both: Column) -> Column:
            spread = F.sqrt(F.greatest(both * (both - n) / (n * n * (n - 1)), F.lit(1e-9)))
            return F.when(both == 0, 0.0).otherwise(2 * upper_tail(F.abs(changes - both / n) / spread))

        return once(2 * ones * (n - ones), tail)

    def correlation(codes: Column, n: Column) -> Column:
        def tail(off: Column) -> Column:
            varied = F.aggregate(off, F.lit(0.0), lambda a, b: a + b * b)
            joint = F.aggregate(F.zip_with(F.slice(off, 2, F.size(off)), F.slice(off, 1, F.size(off) - 1), lambda a, b: a * b),
                                F.lit(0.0), lambda a, b: a + b)
            return F.when(varied == 0, 0.0).otherwise(2 * upper_tail(F.abs(joint / varied + 1 / n) * F.sqrt(n)))

        mean = F.aggregate(codes, F.lit(0.0), lambda a, b: a + b) / n
        return once(once(mean, lambda m: F.transform(codes, lambda c: c - m)), tail)

    def commonness(ranks: Column) -> Column:
        """Whether the letters are as common as those of words, by their mean rank, and vowels
        and consonants take turns as often. Both together are about normal for random letters."""
        vowels = F.transform(ranks, lambda r: r.isin([LETTERS.index(v) + 1 for v in "aeiou"]).cast("int"))
        turns = once(vowels, lambda v: F.aggregate(
            F.zip_with(F.slice(v, 2, F.size(v)), F.slice(v, 1, F.size(v) - 1), lambda a, b: (a != b).cast("int")), F.lit(0), lambda a, b: a + b))
        n, total = F.size(ranks), F.aggregate(ranks, F.lit(0.0), lambda a, b: a + b)
        by_rank = (n * RANK_MEAN - total) / (F.sqrt(n) * RANK_SPREAD)
        by_turns = (turns - (n - 1) * TURN_SHARE) / (F.sqrt(n - 1) * TURN_SPREAD)
        return F.when(n < 2, 1.0).otherwise(upper_tail((by_rank + by_turns) / BOTH_SPREAD))

    def judge(of: Column, split: Column) -> Column:
        n = F.size(split).cast("double")
        least = once(F.transform(split, lambda c: F.instr(of["letters"], c) - 1.0), lambda codes: F.least(
            uniformity(codes, n, of), correlation(codes, n),
            once(F.transform(codes, lambda c: (c >= of["size"] / 2).cast("int")), lambda high: runs(high, n))))
        ranks = F.filter(F.transform(split, lambda c: F.instr(F.lit(LETTERS), F.lower(c))), lambda r: r > 0)
        return F.when(of["words"], F.least(3 * least, once(ranks, commonness))).otherwise(3 * least)

    # Small letters alone are taken for a word: long compounds can't be told from keys.
    return F.when(token.rlike("^[a-z]+$"), 0.0).otherwise(F.least(once(plain, lambda t: once(alphabet_of(t), lambda of: once(
        F.filter(F.split(t, ""), lambda c: c != ""), lambda split: judge(of, split)))), F.lit(1.0)))


def random_spans(candidates: Column) -> Column:
    """The candidates that the weighted false-discovery procedure does not rule out."""
    mean_length = F.aggregate(candidates, F.lit(0.0), lambda a, s: a + F.length(s["value"])) / F.size(candidates)
    judged = F.transform(candidates, lambda s: F.struct(
        (randomness(s["value"]) * mean_length / F.length(s["value"])).alias("p"), s.alias("span")))

    def stay(judged: Column) -> Column:
        ordered = F.array_sort(F.transform(judged, lambda j: j["p"]))
        passed = F.transform(ordered, lambda p, i: F.when(p <= FALSE_DISCOVERY_RATE * (i + 1) / F.size(ordered), p).otherwise(-1.0))
        ruled_out = F.array_max(passed)
        return F.transform(F.filter(judged, lambda j: j["p"] > ruled_out), lambda j: j["span"])

    return F.when(F.size(candidates) == 0, candidates).otherwise(F.transform(F.array(judged), stay)[0])


def with_secret_spans(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Adds ``secret_spans``: kind (a place in ``KINDS``), start and end in characters, by start."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    known = F.concat(pattern_spans(text, 0, ASSIGN, 2, ASSIGN_VALUE_LENGTH), pattern_spans(text, 1, ACCESS), pattern_spans(text, 2, HEX))
    found = docs.withColumn("secret_spans", F.struct(known.alias("known"), pattern_spans(text, 3, TOKEN).alias("tokens")))
    base = F.col("secret_spans.known")
    others = F.filter("secret_spans.tokens", lambda t: ~F.exists(base, lambda b: (b["start"] < t["end"]) & (t["start"] < b["end"])))
    found = found.withColumn("secret_spans", F.struct(base.alias("known"), others.alias("tokens")))
    spans = F.array_sort(F.concat(F.col("secret_spans.known"), random_spans(F.col("secret_spans.tokens"))))
    return found.withColumn("secret_spans", F.transform(spans, lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"))))


def count_spans(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == KINDS.index(kind))).cast("long")


def written_spans(spans: Column) -> Column:
    """Spans as kind:start:end, comma-joined."""
    kinds = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", kinds[s["kind"]], s["start"], s["end"])), ",")


def mask_secrets(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """The documents with each secret, or run of overlapping ones, replaced by ``MASK``."""
    text = F.col(text_col)

    def cut(done: Column, s: Column) -> Column:
        between = F.substring(text, done["at"] + 1, s["start"] - done["at"])
        return F.struct(F.greatest(done["at"], s["end"]).alias("at"),
                        F.when(s["start"] >= done["at"], F.concat(done["text"], between, F.lit(MASK))).otherwise(done["text"]).alias("text"))

    done = F.aggregate("secret_spans", F.struct(F.lit(0).alias("at"), F.lit("").alias("text")), cut,
                       lambda d: F.concat(d["text"], F.substring(text, d["at"] + 1, F.length(text))))
    return (with_secret_spans(docs, text_col)
            .withColumn(text_col, F.when(F.size("secret_spans") > 0, done).otherwise(text)).drop("secret_spans"))
