"""Finds credentials in texts with column expressions only.

Three rules name the usual shapes (an assignment to a password-like name, an
access key id, a long hexadecimal run). A battery of randomness tests adds
tokens that no rule names: per inferred encoding, a token's characters are
tested for a uniform alphabet (chi-squared), for the number of runs and for
serial correlation, and a false-discovery bound per length class decides how
strong the evidence must be.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tipoff.session import cut_lineage

# Kinds in the order in which spans with one start are listed.
KINDS = ("assign", "access", "hex", "random")

ASSIGN = (r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?"""
          r"([A-Za-z0-9+/_.=-]+)")
MIN_ASSIGNED = 6
ACCESS = r"AKIA[A-Z0-9]{16,}"
HEX = r"[0-9a-f]{24,}"

# A token that may be a key in some text encoding.
CANDIDATE = r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}"

# Chance that two symbols of written text are equal (index of coincidence): for
# letters, for text whose only letters are a to f (their shares of English, made
# to sum to one), and for the digits of dates and times to the minute (20240131093000) from 2000 to 2029.
WRITTEN_LETTERS, WRITTEN_A_TO_F, WRITTEN_DIGITS = 0.065, 0.26, 0.22

_UPPER, _LOWER, _DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz", "0123456789"

# Encodings from the narrowest alphabet to the widest: symbols in value order and
# the coincidence of written text in them. Padding carries no value and isn't
# among them. The last one is for tokens that mix both kinds of base64.
ENCODINGS = (
    ("decimal", _DIGITS, WRITTEN_DIGITS),
    ("hex", _DIGITS + "abcdef", WRITTEN_A_TO_F),
    ("upper hex", _DIGITS + "ABCDEF", WRITTEN_A_TO_F),
    ("lower letters", _LOWER, WRITTEN_LETTERS),
    ("base32", _UPPER + "234567", WRITTEN_LETTERS),
    ("lower base36", _DIGITS + _LOWER, WRITTEN_LETTERS),
    ("base62", _UPPER + _LOWER + _DIGITS, WRITTEN_LETTERS),
    ("base64", _UPPER + _LOWER + _DIGITS + "+/", WRITTEN_LETTERS),
    ("url-safe base64", _UPPER + _LOWER + _DIGITS + "-_", WRITTEN_LETTERS),
    ("mixed base64", _UPPER + _LOWER + _DIGITS + "+/-_", WRITTEN_LETTERS),
)

# Spans added per length class hold at most this expected share of written text.
FALSE_DISCOVERY_RATE = 0.01

# A token whose runs, serial correlation or chi-squared is this unlikely for
# random characters is structured, whatever its alphabet.
STRUCTURED_P = 0.001

_BLOCK = 256


def _let(value: Column, use) -> Column:
    """``use(value)`` with the value computed once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def _total(numbers: Column) -> Column:
    return F.aggregate(numbers, F.lit(0).cast("long"), lambda total, x: total + x)


def _running_sum(numbers: Column) -> Column:
    """Running sums of an array, block by block so that long arrays stay cheap."""
    def sums(blocks: Column) -> Column:
        return _let(F.transform(blocks, _total), lambda totals: F.flatten(F.transform(
            blocks, lambda block, index: F.aggregate(
                block, F.struct(_total(F.slice(totals, F.lit(1), index)).alias("at"),
                                F.array().cast("array<bigint>").alias("out")),
                lambda acc, x: F.struct((acc["at"] + x).alias("at"),
                                        F.array_append(acc["out"], acc["at"] + x).alias("out")),
                lambda acc: acc["out"]))))

    return _let(numbers, lambda all_: _let(F.transform(
        F.sequence(F.lit(1), F.greatest(F.size(all_), F.lit(1)), F.lit(_BLOCK)),
        lambda first: F.slice(all_, first, F.lit(_BLOCK))), sums))


def _no_spans() -> Column:
    return F.array().cast("array<struct<start:bigint,kind:int,end:bigint,token:string>>")


def _spans(text: Column, pattern: str, kind: str, tokens: Column | None = None) -> Column:
    """Leftmost non-overlapping matches as (start, kind, end, token), in code points.

    The pieces between the matches and the matches themselves alternate, so
    running sums of their lengths are the positions. ``tokens`` replaces the
    matched text as the token (one entry per match, the same match order).
    """
    def spans(m: Column) -> Column:
        before = F.concat(F.array(F.lit(0)), F.transform(m["matches"], F.length))
        steps = F.zip_with(F.transform(m["pieces"], F.length), before,
                           lambda piece, match: (piece + match).cast("long"))
        return F.transform(
            F.arrays_zip(F.slice(_running_sum(steps), F.lit(1), F.size(m["matches"])).alias("at"),
                         m["matches"].alias("match"), m["tokens"].alias("token")),
            lambda x: F.struct(x["at"].alias("start"), F.lit(KINDS.index(kind)).alias("kind"),
                               (x["at"] + F.length(x["match"])).alias("end"), x["token"].alias("token")))

    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    found = _let(F.struct(F.split(text, pattern, -1).alias("pieces"), matches.alias("matches"),
                          (matches if tokens is None else tokens).alias("tokens")), spans)
    return F.when(text.rlike(pattern), found).otherwise(_no_spans())


def _normal_cdf(z: Column) -> Column:
    """Standard normal distribution function (error below 1e-7)."""
    def value(m: Column) -> Column:
        z, x = m["z"], F.abs(m["z"]) / 2.0 ** 0.5
        t = m["t"]
        upper = t * (0.254829592 + t * (-0.284496736 + t * (1.421413741 + t * (
            -1.453152027 + t * 1.061405429)))) * F.exp(-x * x) / 2
        return F.when(z < 0, upper).otherwise(1 - upper)

    return _let(z, lambda z: _let(F.struct(
        z.alias("z"), (1 / (1 + 0.3275911 * F.abs(z) / 2.0 ** 0.5)).alias("t")), value))


def _two_sided(z: Column) -> Column:
    return 2 * _normal_cdf(-F.abs(z))


def _sum(values: Column, of=lambda x: x) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda total, x: total + of(x))


def randomness_tests(token: Column) -> Column:
    """The battery's results for one token, as a struct; null for one of padding only.

    * ``encoding``: the narrowest alphabet of ``ENCODINGS`` with every character but padding;
    * ``p_uniform``: chi-squared test of equally likely symbols (small: uneven);
    * ``p_runs``: two-sided test of the number of runs of low and high symbols;
    * ``p_serial``: two-sided test of the correlation of neighbouring symbols;
    * ``p_written``: chance that written text of this length repeats its letters
      as rarely as the token does (the normal approximation of a Poisson count).
    """
    def inputs(m: Column) -> Column:
        token, alphabet = m["token"], m["alphabet"]
        squares = _sum(F.split(alphabet, ""), lambda s: F.pow(
            (F.length(token) - F.length(F.replace(token, s, F.lit("")))).cast("double"), F.lit(2.0)))
        values = F.transform(F.split(token, ""), lambda s: F.instr(alphabet, s).cast("double"))
        encoding = F.coalesce(*[F.when(alphabet == symbols, F.lit(name)) for name, symbols, _ in ENCODINGS])
        coincidence = F.coalesce(*[F.when(alphabet == symbols, F.lit(chance)) for _, symbols, chance in ENCODINGS])
        return F.struct(encoding.alias("encoding"), F.length(token).cast("double").alias("n"),
                        F.length(alphabet).cast("double").alias("size"), squares.alias("squares"),
                        values.alias("values"), coincidence.alias("coincidence"))

    def results(m: Column) -> Column:
        n, size, values = m["n"], m["size"], m["values"]
        free = size - 1
        chi = size / n * m["squares"] - n
        # chi-squared to normal by its cube root
        uniform = _normal_cdf((1 - 2 / (9 * free) - F.pow(chi / free, F.lit(1 / 3)))
                              / F.sqrt(2 / (9 * free)))
        high = F.transform(values, lambda v: (v > size / 2).cast("double"))
        n_high = _sum(high)
        expected = 1 + 2 * n_high * (n - n_high) / n
        changes = _sum(F.zip_with(F.slice(high, F.lit(2), F.size(high)),
                                  F.slice(high, F.lit(1), F.size(high) - 1), lambda a, b: F.abs(a - b)))
        spread = (expected - 1) * (expected - 2) / (n - 1)
        runs = F.when(spread > 0, _two_sided((1 + changes - expected) / F.sqrt(spread))).otherwise(0.0)
        mean = _sum(values) / n
        squared = _sum(values, lambda v: (v - mean) * (v - mean))
        products = _sum(F.zip_with(F.slice(values, F.lit(2), F.size(values)),
                                   F.slice(values, F.lit(1), F.size(values) - 1),
                                   lambda a, b: (a - mean) * (b - mean)))
        serial = F.when(squared > 0, _two_sided(products / squared * F.sqrt(n))).otherwise(0.0)
        equal_pairs, written_pairs = (m["squares"] - n) / 2, n * (n - 1) / 2 * m["coincidence"]
        written = _normal_cdf(2 * (F.sqrt(equal_pairs + 0.375) - F.sqrt(written_pairs + 0.375)))
        return F.struct(m["encoding"].alias("encoding"), uniform.alias("p_uniform"),
                        runs.alias("p_runs"), serial.alias("p_serial"), written.alias("p_written"))

    def tested(symbols: Column) -> Column:
        alphabet = F.coalesce(*[F.when(F.translate(symbols, known, "") == "", F.lit(known))
                                for _, known, _ in ENCODINGS])
        named = F.struct(symbols.alias("token"), alphabet.alias("alphabet"))
        return F.when(F.length(symbols) > 1, _let(named, lambda m: _let(inputs(m), results)))

    return _let(F.replace(token, F.lit("="), F.lit("")), tested)


def _length_class(token: Column) -> Column:
    return F.floor(F.log2(F.length(token).cast("double"))).cast("int")


def discovery_limits(candidates: DataFrame, rate: float = FALSE_DISCOVERY_RATE) -> dict[int, float]:
    """Largest accepted ``p_written`` per length class (Benjamini-Hochberg within the class).

    Only counts per class and tenth of a decade reach the driver: a few
    thousand numbers at most, whatever the size of the corpus.
    """
    step = F.ceil(-10 * F.log10(F.greatest("p_written", F.lit(1e-30)))).cast("int")
    counts: dict[int, dict[int, int]] = {}
    for row in (candidates.groupBy(_length_class(F.col("token")).alias("length_class"), step.alias("step"))
                .count().collect()):
        counts.setdefault(row["length_class"], {})[row["step"]] = row["count"]
    limits = {}
    for length_class, steps in counts.items():
        tests, below = sum(steps.values()), 0
        for step_value in sorted(steps, reverse=True):
            below += steps[step_value]
            largest_p = 10 ** (-(step_value - 1) / 10)
            if largest_p <= rate * below / tests:
                limits[length_class] = largest_p
    return limits


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 rate: float = FALSE_DISCOVERY_RATE) -> DataFrame:
    """One row per input row: its id and ``spans``, ordered by start and then kind.

    A span is (start, kind, end, token): code points with the end exclusive, and
    ``kind`` an index into ``KINDS``. A null text counts as empty and has no
    spans; repeated rows each keep their own result; other columns, whatever
    their names, are not read. An empty table gives an empty result.

    Rules and tests work inside each row, so no text is shuffled and no key can
    grow hot. Spans are written once to the work folder, because the accepted
    evidence depends on the candidates of the whole corpus.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    assigned = _spans(text, ASSIGN, "assign", F.regexp_extract_all(text, F.lit(ASSIGN), F.lit(2)))
    rules = F.concat(F.filter(assigned, lambda s: F.length(s["token"]) >= MIN_ASSIGNED),
                     _spans(text, ACCESS, "access"), _spans(text, HEX, "hex"))
    # an assignment matches as a whole first, so no candidate overlaps one
    either = f"{ASSIGN}|({CANDIDATE})"
    candidates = F.filter(
        _spans(text, either, "random", F.regexp_extract_all(text, F.lit(either), F.lit(3))),
        lambda s: (s["token"] != "") & ~s["token"].rlike(f"{ACCESS}|{HEX}"))
    found = cut_lineage(
        docs.select(F.col(id_col), rules.alias("rules"), F.when(text.rlike(CANDIDATE), candidates)
                    .otherwise(_no_spans()).alias("candidates"))
        .withColumn("candidates", F.transform("candidates", lambda s: s.withField(
            "tests", randomness_tests(s["token"])))), "secret-spans")
    tested = (found.select(F.explode("candidates").alias("c"))
              .select("c.token", "c.tests.*").where(_unstructured(F.struct("*"))))
    limits = discovery_limits(tested, rate)

    def accepted(span: Column) -> Column:
        limit = F.lit(-1.0)
        for length_class, value in limits.items():
            limit = F.when(_length_class(span["token"]) == length_class, F.lit(value)).otherwise(limit)
        return _unstructured(span["tests"]) & (span["tests"]["p_written"] <= limit)

    added = F.transform(F.filter("candidates", accepted), lambda s: s.dropFields("tests"))
    return found.select(id_col, F.array_sort(F.concat("rules", added)).alias("spans"))


def _unstructured(tests: Column) -> Column:
    return ((tests["p_uniform"] >= STRUCTURED_P) & (tests["p_runs"] >= STRUCTURED_P)
            & (tests["p_serial"] >= STRUCTURED_P))


def spans_text(spans: Column) -> Column:
    """``kind:start:end`` of every span, comma-joined in their order."""
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(
        ":", names[s["kind"]], s["start"], s["end"])))
