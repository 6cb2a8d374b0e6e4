"""Secrets in texts: known shapes, and tokens that look random.

Passwords in assignments, access keys and long hexadecimal strings are found by
their shape. Other long tokens go through a battery of randomness tests for the
encoding their characters suggest: chi-squared for an even use of the alphabet, the
shares of small letters, of signs and of letters frequent in words, runs of one kind
of character, and correlation of neighbours. A token counts as structured, and so as
harmless, if the tests reject randomness while the false
discovery rate among tokens of about its length is held; what is left is a secret.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from geomatch.session import table_path

ASSIGN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{16,}"
HEX = r"[0-9a-f]{24,}"
TOKEN = r"[A-Za-z0-9+/_-]{20,}={0,2}"
KINDS = ("assign", "access", "hex", "random")
LEAST_ASSIGNED = 6

# By encoding: its characters, their number without signs, and how often a random neighbour is of another kind (case, digit).
ENCODINGS = (
    (r"^([0-9a-f]+|[0-9A-F]+)$", 16, 0.469),
    (r"^[A-Z2-7]+=*$", 32, 0.305),
    (r"^([^A-Z]+|[^a-z]+)$", 36, 0.401),
    (r"", 62, 0.622),
)
FALSE_DISCOVERIES = 0.01
LENGTH_CLASSES = 8
BINS_PER_E = 4
# Characters of a token looked at together.
PIECE = 1000


def found_spans(text: Column, found: Column, pattern: str, kind: int) -> Column:
    """(start, kind, end, said) of each match, from the matches and the text between them; in code points, end exclusive."""

    def add(seen: Column, x: Column) -> Column:
        start = seen.pos + F.length(x["0"])
        end = start + F.length(x["1"])
        span = F.struct(start.alias("start"), F.lit(kind).alias("kind"), end.alias("end"), x["1"].alias("said"))
        return F.struct(end.alias("pos"), F.concat(seen.spans, F.array(span)).alias("spans"))

    none = F.array().cast("array<struct<start:int,kind:int,end:int,said:string>>")
    start = F.struct(F.lit(0).alias("pos"), none.alias("spans"))
    pairs = F.arrays_zip(F.slice(F.split(text, pattern), F.lit(1), F.size(found)).alias("0"), found.alias("1"))
    return F.when(F.size(found) > 0, F.aggregate(pairs, start, add, lambda seen: seen.spans)).otherwise(none)


def matches(text: Column, pattern: str) -> Column:
    return F.regexp_extract_all(text, F.lit(pattern), F.lit(0))


def lettered(token: Column) -> Column:
    """Numbers and ruled lines aren't encodings; whether a token with letters is one, the tests say."""
    return token.rlike("[A-Za-z]")


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of a value that is computed once, though ``use`` names it often and inside other lambdas."""
    return F.element_at(F.transform(F.array(value), use), 1)


def neighbours(core: Column) -> Column:
    """Of a token's characters: ``joint``, the products of neighbouring codes added up, the ``last`` code, and the distinct ``kinds``.

    They are taken piece by piece, so that a token of any length needs little memory.
    """

    def add(seen: Column, char: Column) -> Column:
        code = F.ascii(char).cast("double")
        return F.struct((seen.joint + seen.last * code).alias("joint"), code.alias("last"))

    def add_piece(seen: Column, piece: Column) -> Column:
        return bound(F.split(piece, ""), lambda chars: F.struct(F.aggregate(chars, seen.pair, add).alias("pair"), F.array_union(seen.kinds, chars).alias("kinds")))

    start = F.struct(F.struct(F.lit(0.0).alias("joint"), F.lit(0.0).alias("last")).alias("pair"), F.array().cast("array<string>").alias("kinds"))
    return F.aggregate(F.regexp_extract_all(core, F.lit(f".{{1,{PIECE}}}"), F.lit(0)), start, add_piece)


def structure(token: Column) -> Column:
    """Minus the logarithm of the chance that a random token looks as structured as this one."""

    def by_encoding(value: int) -> Column:
        found = F.lit(ENCODINGS[-1][value])
        for encoding in ENCODINGS[-2::-1]:
            found = F.when(token.rlike(encoding[0]), encoding[value]).otherwise(found)
        return found

    # Signs are rare in encodings and part the words of paths and names, so the other tests leave them out.
    core = F.translate(token, "+/_-=", "")
    n = F.greatest(F.length(core), F.lit(1)).cast("double")
    known = F.struct(core.alias("core"), n.alias("n"), neighbours(core).alias("near"), by_encoding(1).alias("size"), by_encoding(2).alias("change"))

    def counted(k: Column) -> Column:
        """Code and number of each distinct character."""
        return F.transform(k.near.kinds, lambda c: F.struct(F.ascii(c).cast("double").alias("code"), (k.n - F.length(F.replace(k.core, c, F.lit("")))).alias("times")))

    return bound(known, lambda k: bound(counted(k), lambda counts: battery(token, k.core, k.n, k.near.pair, counts, k.size, k.change)))


def battery(token: Column, core: Column, n: Column, near: Column, counts: Column, size: Column, change: Column) -> Column:
    """The tests of one token, from what is counted in it; the most surprising decides."""
    above = lambda count, of, share: 2 * F.sqrt(of) * (F.asin(F.sqrt(F.greatest(count - 0.5, F.lit(0.0)) / of)) - F.asin(F.sqrt(share)))
    signs = above(F.regexp_count(token, F.lit("[+/_-]")), F.length(token), F.lit(1 / 32))
    # Half to two thirds of the letters of words are among these eight.
    wordy = F.when(size > 16, above(F.regexp_count(core, F.lit("[aeinorstAEINORST]")), n, F.when(size == 62, 16 / 62).otherwise(8 / size))).otherwise(0.0)
    small, large = (F.regexp_count(core, F.lit(kind)) for kind in ("[a-z]", "[A-Z]"))
    cases = F.when(size == 62, F.abs(small - large) / F.sqrt(F.greatest(small + large, F.lit(1)))).otherwise(0.0)

    added = lambda value: F.aggregate(counts, F.lit(0.0), lambda s, c: s + value(c))
    squares = added(lambda c: c.times * c.times)
    freedom = size - 1
    chi = F.pow((squares * size / n - n) / freedom, F.lit(1 / 3))
    even = (chi - (1 - 2 / (9 * freedom))) / F.sqrt(2 / (9 * freedom))

    runs = F.regexp_count(core, F.lit("[a-z]+|[A-Z]+|[0-9]+"))
    kinds = F.abs(runs - 1 - (n - 1) * change) / F.sqrt(F.greatest(n - 1, F.lit(1)) * change * (1 - change))

    # Codes are whole numbers, so the sums are exact, and so is centring them afterwards but for the last digits.
    total = added(lambda c: c.times * c.code)
    mean = total / n
    power = added(lambda c: c.times * c.code * c.code) - total * mean
    ends = F.ascii(core) + near.last
    joint = near.joint - mean * (2 * total - ends) + (n - 1) * mean * mean
    serial = F.when(power > 1e-6 * n, F.abs(joint / power) * F.sqrt(n)).otherwise(10.0)

    z = F.greatest(even, signs, wordy, cases, kinds, serial, F.lit(0.0))
    # The normal tail, one half at 0, times nine: one side of the first three tests and both of the others.
    return F.greatest(F.lit(0.0), 0.717 * z + 0.416 * z * z - F.log(F.lit(4.5)))


def length_class(token: Column) -> Column:
    return F.least(F.lit(LENGTH_CLASSES - 1), F.floor(2 * F.log2(F.length(token) / 20))).cast("int")


def structure_limits(docs: DataFrame, rate: float = FALSE_DISCOVERIES) -> list[float]:
    """For each class of lengths, from which structure on a token is harmless (Benjamini-Hochberg).

    Tokens are counted by class and by their structure in steps, so a table of
    fixed size says it all, whatever the number of tokens.
    """
    tokens = docs.select(F.explode(F.array_distinct(F.filter(matches(F.col("text"), TOKEN), lettered))).alias("token"))
    steps = F.least(F.lit(100 * BINS_PER_E), F.floor(structure(F.col("token")) * BINS_PER_E)).cast("int")
    counts = tokens.select(length_class(F.col("token")).alias("length"), steps.alias("step")).groupBy("length", "step").count().collect()
    limits = [float("inf")] * LENGTH_CLASSES
    for length in range(LENGTH_CLASSES):
        own = sorted(((r.step, r["count"]) for r in counts if r.length == length), reverse=True)
        total, found = sum(n for _, n in own), 0
        for step, n in own:
            found += n
            if total * 2.718281828459045 ** (-step / BINS_PER_E) <= rate * found:
                limits[length] = step / BINS_PER_E
    return limits


def scan(docs: DataFrame, limits: list[float] | None = None) -> DataFrame:
    """Add ``spans`` to every row: (start, kind, end) of each secret in ``text``, in order; kinds count in KINDS.

    Positions are in code points, the end exclusive. A null text has no spans.
    Random tokens that overlap a span of another kind are left to it. ``limits``
    come from ``structure_limits``, by default of ``docs`` itself. A column named
    ``spans`` is replaced.
    """
    limits = structure_limits(docs) if limits is None else limits
    of = lambda t: structure(t) >= F.element_at(F.array(*map(F.lit, limits)), length_class(t) + 1)
    named = {"assign": ASSIGN, "access": ACCESS, "hex": HEX, "random": TOKEN}
    # The caller's columns travel as one, so that no name can clash.
    own = F.struct(*(F.col(f"`{c}`") for c in docs.columns if c != "spans")).alias("row")
    rows = docs.select(own, F.coalesce("text", F.lit("")).alias("text"))
    rows = rows.withColumns({kind: matches(F.col("text"), pattern) for kind, pattern in named.items()})
    rows = rows.withColumns({kind: found_spans(F.col("text"), F.col(kind), pattern, k) for k, (kind, pattern) in enumerate(named.items())})
    assigned = F.filter("assign", lambda s: F.length(F.regexp_extract(s.said, ASSIGN, 2)) >= LEAST_ASSIGNED)
    rows = rows.withColumn("known", F.concat(assigned, "access", "hex"))
    apart = lambda s: ~F.exists("known", lambda k: (k.start < s.end) & (s.start < k.end))
    random = F.filter("random", lambda s: lettered(s.said) & apart(s) & ~of(s.said))
    spans = F.transform(F.array_sort(F.concat("known", random)), lambda s: F.struct(s.start.alias("start"), s.kind.alias("kind"), s.end.alias("end")))
    return rows.select("row", spans.alias("found")).select("row.*", F.col("found").alias("spans"))


def mask(docs: DataFrame, limits: list[float] | None = None, sign: str = "[SECRET]") -> DataFrame:
    """The same rows and columns with every secret in ``text`` replaced by ``sign``; ``n_chars``, if there, follows."""

    def add(seen: Column, span: Column) -> Column:
        between = F.substring("text", seen.pos + 1, span.start - seen.pos)
        new = F.when(span.start >= seen.pos, F.concat(seen.out, F.array(between, F.lit(sign)))).otherwise(seen.out)
        return F.struct(F.greatest(seen.pos, span.end).alias("pos"), new.alias("out"))

    start = F.struct(F.lit(0).alias("pos"), F.array().cast("array<string>").alias("out"))
    rest = lambda seen: F.concat(F.array_join(seen.out, ""), F.substring("text", seen.pos + 1, F.length("text")))
    scanned = scan(docs.withColumn("_own", F.col("spans")) if "spans" in docs.columns else docs, limits)
    masked = scanned.withColumn("text", F.when(F.size("spans") > 0, F.aggregate("spans", start, add, rest)).otherwise(F.col("text")))
    if "n_chars" in docs.columns:
        changed = F.when(F.size("spans") > 0, F.length("text")).otherwise(F.col("n_chars"))
        masked = masked.withColumn("n_chars", changed.cast(docs.schema["n_chars"].dataType))
    masked = masked.drop("spans").withColumnRenamed("_own", "spans") if "spans" in docs.columns else masked.drop("spans")
    return masked.select(docs.columns)


def written(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.element_at(names, s.kind + 1), s.start.cast("string"), s.end.cast("string"))), ",")


def secrets_in_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The secrets in every document: numbers of each known kind, and where all of them lie."""
    found = scan(spark.read.parquet(table_path(data_dir, "documents")).select("doc_id", "text"))
    number = lambda kind: F.size(F.filter("spans", lambda s: s.kind == kind)).cast("long")
    return found.select(
        "doc_id", number(0).alias("n_assign"), number(1).alias("n_access"), number(2).alias("n_hex"),
        F.sha2(written(F.filter("spans", lambda s: s.kind < 3)), 256).alias("base_sha256"), written(F.col("spans")).alias("spans"),
    )
