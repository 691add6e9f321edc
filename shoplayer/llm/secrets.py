"""Secret scanning: known forms, and strings that look random.

Long encoded strings are tested against the way people write: the chi-squared
statistic of their symbols says how far they are from a written string's
uneven use of letters, and runs and serial correlation must not show an order.
The false-discovery rate is controlled apart for each class of lengths, since
short strings give weak evidence, and apart for strings without digits, most of
which are long words and paths.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplayer.llm.common import ROW, stored, with_row_key

#: Kind, pattern, the group whose length counts, its least length.  A match that is too short is passed over whole.
FORMS = (
    ("assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    ("access", r"AKIA[A-Z0-9]+", 0, 18),
    ("hex", r"[0-9a-f]{16,}", 0, 16),
)
#: A whole run of 20 or more encoded characters.
ENCODED = r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}+"

#: Encodings from the narrowest: pattern, alphabet in order, kinds of symbols, and how much more often than
#: by chance two symbols of a written string are the same.  Letters alone are held against the alphabet
#: with digits that they may come from, but their order is that of the letters.
ENCODINGS = (
    (r"^[0-9]+$", "0123456789", 10, 0.5),
    (r"^[0-9a-f]+$", "0123456789abcdef", 16, 1.0),
    (r"^[0-9A-F]+$", "0123456789ABCDEF", 16, 1.0),
    (r"^[a-z]+$", "abcdefghijklmnopqrstuvwxyz", 64, 3.2),
    (r"^[A-Z]+$", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", 32, 1.1),
    (r"^[A-Za-z]+$", "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz", 64, 3.2),
    (r"^[A-Z2-7]+$", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567", 32, 1.1),
    (r"^[0-9A-Z]+$", "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ", 36, 1.4),
    (r"", "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/-_", 64, 3.2),
)

SPAN = "array<struct<start:int,rank:int,end:int,kind:string>>"


def matches(text: Column, pattern: str) -> Column:
    return F.regexp_extract_all(text, F.lit(pattern), F.lit(0))


#: Matches that are walked through together.
WALK = 128


def placed(text: Column, found: Column, pattern: str) -> Column:
    """Each match with its ``start`` and ``end`` in characters, from the lengths of matches and gaps.

    An array that grows is copied at every step, so matches are walked through in
    blocks: first the blocks' lengths are added up, then those within each block.
    """
    def ends(sizes: Column, start: Column) -> Column:
        """``start`` and the running sum of ``sizes`` after it."""
        first = F.struct(start.cast("int").alias("at"), F.array(start.cast("int")).alias("out"))
        return F.aggregate(sizes, first, lambda s, n: F.struct((s["at"] + n).alias("at"), F.array_append(s["out"], s["at"] + n).alias("out")), lambda s: s["out"])

    def bound(value: Column, use) -> Column:
        """``use`` of a value that is computed once only."""
        return F.transform(F.array(value), use)[0]

    def in_blocks(pairs: Column) -> Column:
        starts = F.sequence(F.lit(1), F.size(pairs), F.lit(WALK))
        return F.transform(starts, lambda k: bound(F.slice(pairs, k, F.lit(WALK)), lambda b: F.struct(
            b.alias("pairs"), F.aggregate(b, F.lit(0), lambda n, p: n + p["size"]).alias("size"))))

    gaps = F.slice(F.split(text, pattern, -1), F.lit(1), F.size(found))
    pairs = F.zip_with(found, gaps, lambda m, gap: F.struct(m.alias("match"), (F.char_length(gap) + F.char_length(m)).alias("size")))
    whole = bound(bound(pairs, in_blocks), lambda x: F.zip_with(
        x, F.slice(ends(F.transform(x, lambda b: b["size"]), F.lit(0)), F.lit(1), F.size(x)), lambda b, at: F.struct(b["pairs"].alias("pairs"), at.alias("at"))))
    span = lambda p, end: F.struct(p["match"].alias("match"), (end - F.char_length(p["match"])).alias("start"), end.alias("end"))
    walk = F.flatten(F.transform(whole, lambda b: F.zip_with(b["pairs"], F.slice(ends(F.transform(b["pairs"], lambda p: p["size"]), b["at"]), F.lit(2), F.size(b["pairs"])), span)))
    return F.when(F.size(found) > 0, walk).otherwise(F.expr("cast(array() as array<struct<match:string,start:int,end:int>>)"))


def normal_tail(z: Column) -> Column:
    """P(Z <= z) of the standard normal distribution, by its logistic approximation."""
    return 1 / (1 + F.exp(-(1.5976 * z + 0.070566 * z * z * z)))


def randomness(token: Column) -> Column:
    """The probability that a written string looks as random as ``token``; 1 if its symbols show an order.

    Digits alone are numbers and get 1.
    """
    def by_encoding(value):
        column = None
        for pattern, alphabet, kinds, excess in reversed(ENCODINGS):
            here = F.lit(value(alphabet, kinds, excess))
            column = here if column is None else F.when(token.rlike(pattern), here).otherwise(column)
        return column

    n = F.char_length(token)
    letters = by_encoding(lambda a, k, e: a)
    kinds = by_encoding(lambda a, k, e: float(k))
    excess = by_encoding(lambda a, k, e: e)
    symbols = F.split(token, "")
    # Occurrences of a symbol: what the string loses without it.
    squares = F.aggregate(F.array_distinct(symbols), F.lit(0.0), lambda s, c: s + F.pow(n - F.char_length(F.replace(token, c, F.lit(""))), F.lit(2)))
    chi = kinds / n * squares - n
    written = excess * n
    looks = normal_tail((chi - (kinds - 1) - written) / F.sqrt(2 * (kinds - 1 + 2 * written)))

    centred = F.transform(symbols, lambda c: F.instr(letters, c) - (F.char_length(letters) + 1) / 2)
    ahead = F.zip_with(F.slice(centred, F.lit(1), n - 1), F.slice(centred, F.lit(2), n - 1), lambda a, b: F.struct(a.alias("a"), b.alias("b")))
    total = lambda items, f: F.aggregate(items, F.lit(0.0), lambda s, x: s + f(x))
    serial = total(ahead, lambda p: p["a"] * p["b"]) / F.greatest(total(centred, lambda a: a * a), F.lit(1e-9)) * F.sqrt(n)
    changes = total(ahead, lambda p: F.when((p["a"] > 0) != (p["b"] > 0), 1.0).otherwise(0.0))
    high = total(centred, lambda a: F.when(a > 0, 1.0).otherwise(0.0))
    mean = 2 * high * (n - high) / n
    runs = (changes - mean) / F.sqrt(F.greatest(mean * (mean - 1) / (n - 1), F.lit(1e-9)))
    ordered = F.greatest(F.abs(serial), F.abs(runs)) > 3
    return F.when(token.rlike("^[0-9]+$") | ordered, 1.0).otherwise(looks)


def run_class(token: Column) -> Column:
    """Runs of about the same length share a class; those without a digit have their own, below zero."""
    size = F.floor(F.log2(F.char_length(token))).cast("int")
    return F.when(token.rlike("[0-9]"), size).otherwise(-size)


def discovery_limits(tokens: DataFrame, rate: float) -> dict[int, float]:
    """For each class of runs the largest p that keeps the share of false discoveries within ``rate``.

    Works on a histogram of ``tokens`` (``run_class``, ``p``), which is small however many there are.
    """
    steps = tokens.where("p < 1").groupBy("run_class", F.floor(-50 * F.log10(F.greatest("p", F.lit(1e-12)))).alias("step")) \
        .agg(F.count("*").alias("n"), F.max("p").alias("p"))
    every = tokens.groupBy("run_class").agg(F.count("*").alias("tested"))
    so_far = F.sum("n").over(Window.partitionBy("run_class").orderBy(F.col("step").desc()))
    limits = steps.withColumn("found", so_far).join(every, "run_class").where(F.col("p") <= rate * F.col("found") / F.col("tested")) \
        .groupBy("run_class").agg(F.max("p").alias("p"))
    return {row.run_class: row.p for row in limits.collect()}


def find_secrets(docs: DataFrame, rate: float = 0.01) -> DataFrame:
    """One row per document: ``ROW``, ``doc_id``, ``secrets``, an array of (``start``, ``rank``, ``end``, ``kind``).

    Kinds are those of ``FORMS`` and ``random``; positions count characters, the
    end is exclusive, and the array is sorted by start and kind.  Matches of one
    kind don't overlap.  Null and empty texts have an empty array.
    """
    text = F.coalesce("text", F.lit(""))
    patterns = {kind: pattern for kind, pattern, _, _ in FORMS} | {"random": ENCODED}
    raw = with_row_key(docs).select(ROW, "doc_id", text.alias("text"), *[matches(text, p).alias(k) for k, p in patterns.items()])
    at = raw.select(ROW, "doc_id", *[placed(F.col("text"), F.col(k), p).alias(k) for k, p in patterns.items()])

    def valid(rank: int, kind: str, pattern: str, group: int, least: int) -> Column:
        counted = (lambda m: m["match"]) if not group else (lambda m: F.regexp_extract(m["match"], pattern, group))
        return F.transform(F.filter(kind, lambda m: F.char_length(counted(m)) >= least),
                           lambda m: F.struct(m["start"], F.lit(rank).alias("rank"), m["end"], F.lit(kind).alias("kind")))

    found = stored(at.select(
        ROW, "doc_id", F.concat(*[valid(k, *form) for k, form in enumerate(FORMS)]).cast(SPAN).alias("known"),
        F.transform("random", lambda m: F.struct(m["start"], m["end"], run_class(m["match"]).alias("run_class"),
                                                 randomness(m["match"]).alias("p"))).alias("tested")), "secrets")
    limits = discovery_limits(found.select(F.inline("tested")), rate)
    within = lambda t: F.coalesce(*[F.when(t["run_class"] == c, t["p"] <= p) for c, p in limits.items()], F.lit(False))
    random = F.transform(F.filter("tested", within), lambda t: F.struct(t["start"], F.lit(len(FORMS)).alias("rank"), t["end"], F.lit("random").alias("kind")))
    return found.select(ROW, "doc_id", F.array_sort(F.concat("known", random.cast(SPAN))).alias("secrets"))


def span_list(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each document holds passwords, access keys, long hexadecimal or random strings."""
    found = find_secrets(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    of = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    base = F.filter("secrets", lambda s: s["kind"] != "random")
    return found.select("doc_id", *[of(form[0]) for form in FORMS], F.sha2(span_list(base), 256).alias("base_sha256"),
                        span_list(F.col("secrets")).alias("spans"))
