"""Secret scans: credential patterns plus a randomness test battery over unlabelled strings.

Patterns catch what names itself (``api_key = ...``), access key ids and long hex strings.  Everything
else that could be a secret is a long run of encoding characters.  Each run's encoding is inferred and
three statistics say how far it is from ordinary text or identifiers in that encoding: the chi-squared
uniformity of its symbols, its number of runs of one character class, and its serial correlation.
The combined p-values pass a false-discovery control within length bands, because long runs carry more
evidence and outnumber short ones differently in each corpus.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from taxilens.llm.common import read_table, stage

ASSIGNMENT = (r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
#: Shortest value that counts as an assigned secret.
ASSIGNED_LENGTH = 12
ACCESS_KEY = r"AKIA[A-Z0-9]{14,}"
HEX = r"[0-9a-f]{16,}"
#: Shortest run of encoding characters that is tested.
RUN_LENGTH = 20
RUN = rf"[A-Za-z0-9+/_=-]{{{RUN_LENGTH},}}"
KINDS = ("assign", "access", "hex", "random")

#: Share of accepted runs that may be ordinary text.
FALSE_DISCOVERY_RATE = 0.001
#: Ordinary text: chance that two symbols are equal per encoding, class changes per step, serial correlation.
TEXT_COLLISION = {"hex": 0.10, "base32": 0.066, "base64": 0.060}
SYMBOLS = {"hex": 16, "base32": 32, "base64": 64}
TEXT_CLASS_CHANGES = 0.2
TEXT_CORRELATION = 0.4
#: p-values are counted in steps of a tenth of a power of ten, down to 1e-30.
P_STEPS_PER_DECADE = 10
LAST_P_STEP = 300

#: ``extra`` is the number of bytes by which a span's place in UTF-8 exceeds its place in code points.
SPAN = "array<struct<start:bigint,rank:int,kind:string,end:bigint,extra:bigint,step:int,band:int>>"
HITS = "array<struct<start:bigint,end:bigint,extra:bigint,value:string>>"


def _with(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, also where the body uses it for every element of an array."""
    return F.transform(F.array(value), body)[0]


def _running(values: Column, join: Callable[[Column, Column], Column]) -> Column:
    """Running results of ``join`` over an array; the second argument is null for the first elements.

    Each pass doubles how far back an element reaches, so n elements take n log n steps.
    """
    def passes(given: Column) -> Column:
        last = F.floor(F.log2(F.greatest(F.size(given), F.lit(1)))).cast("int")
        reaches = F.transform(F.sequence(F.lit(0), last), lambda k: F.pow(F.lit(2), k).cast("int"))
        return F.aggregate(reaches, given, lambda done, reach: F.transform(
            done, lambda value, i: join(value, F.get(done, i - reach))))

    return _with(values, passes)


def _running_sum(values: Column) -> Column:
    return _running(values, lambda value, before: value + F.coalesce(before, F.lit(0).cast("long")))


def _hits(text: Column, pattern: str) -> Column:
    """All leftmost non-overlapping matches of ASCII characters, with start and end (code points, end exclusive).

    The pieces between the matches alternate with them, so running sums of their lengths place every match.
    """
    def ends(parts: Column) -> Column:
        gap = lambda i: F.get(parts["gaps"], i)
        chars = F.transform(parts["found"], lambda hit, i: (F.length(gap(i)) + F.length(hit)).cast("long"))
        extra = F.transform(parts["found"], lambda _, i: (F.octet_length(gap(i)) - F.length(gap(i))).cast("long"))
        sums = F.struct(parts["found"].alias("found"), _running_sum(chars).alias("ends"), _running_sum(extra).alias("extra"))
        return _with(sums, placed)

    def placed(sums: Column) -> Column:
        return F.transform(sums["found"], lambda hit, i: F.struct(
            (F.get(sums["ends"], i) - F.length(hit)).alias("start"), F.get(sums["ends"], i).alias("end"),
            F.get(sums["extra"], i).alias("extra"), hit.alias("value")))

    parts = F.struct(F.split(text, pattern, -1).alias("gaps"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("found"))
    return F.when(text.rlike(pattern), _with(parts, ends)).otherwise(F.array().cast(HITS))


def _normal_tail_exponent(z: Column) -> Column:
    """-log10 of the normal upper tail probability, by the approximation exp(-0.717 z - 0.416 z^2) / 2 for z > 0."""
    above = F.greatest(z, F.lit(0.0))
    return F.lit(0.30103) + (0.717 * above + 0.416 * above * above) * F.lit(0.4342945)


def _serial_correlation(codes: Column) -> Column:
    """Correlation of each character code with the next one; 1 where all codes are equal."""
    n = F.size(codes)
    mean = F.aggregate(codes, F.lit(0.0), lambda a, c: a + c) / n
    spread = F.aggregate(codes, F.lit(0.0), lambda a, c: a + c * c) - mean * mean * n
    products = F.zip_with(F.slice(codes, F.lit(1), n - 1), F.slice(codes, F.lit(2), n - 1), lambda a, b: a * b)
    # The sum of (a - mean) * (b - mean) over neighbours, without the mean inside the loop.
    lagged = (F.aggregate(products, F.lit(0.0), lambda a, c: a + c)
              - mean * (2 * mean * n - F.get(codes, F.lit(0)) - F.get(codes, n - 1)) + (n - 1) * mean * mean)
    return F.when(spread > 1e-6, F.greatest(F.lit(-1.0), F.least(F.lit(1.0), lagged / spread))).otherwise(1.0)


def _evidence(run: Column) -> Column:
    """-log10 p of a run being ordinary text, from the three tests combined."""
    symbols = F.regexp_extract_all(run, F.lit("."), F.lit(0))
    n = F.length(run).cast("double")
    encoding = (F.when(run.rlike("^(?:[0-9a-f]+|[0-9A-F]+)$"), "hex").when(run.rlike("^[A-Z2-7=]+$"), "base32")
                .otherwise("base64"))

    def by_encoding(values: dict) -> Column:
        return reduce(lambda rest, name: F.when(encoding == name, F.lit(float(values[name]))).otherwise(rest),
                      values, F.lit(float(values["base64"])))

    # Chi-squared against a uniform alphabet is k * sum(c^2) / n - n; text has the mean below instead.
    counts = F.transform(F.array_distinct(symbols), lambda s: (n - F.length(F.replace(run, s, F.lit("")))).cast("double"))
    squares = F.aggregate(counts, F.lit(0.0), lambda total, c: total + c * c)
    k, collision = by_encoding(SYMBOLS), by_encoding(TEXT_COLLISION)
    chi_squared = k * squares / n - n
    text_mean = k * (1 + (n - 1) * collision) - n
    uniformity = (text_mean - chi_squared) / (k * F.sqrt(2 * collision * (1 - collision) * (n - 1) / n))

    classes = F.regexp_count(run, F.lit("[A-Z]+|[a-z]+|[0-9]+|[^A-Za-z0-9]+")) - 1
    expected = TEXT_CLASS_CHANGES * (n - 1)
    runs = (classes - expected) / F.sqrt(expected * (1 - TEXT_CLASS_CHANGES))

    correlation = _with(F.transform(symbols, lambda s: F.ascii(s).cast("double")), _serial_correlation)
    serial = (F.lit(TEXT_CORRELATION) - correlation) * F.sqrt(n)
    return _normal_tail_exponent((uniformity + runs + serial) / F.sqrt(F.lit(3.0)))


def _spans(hits: Column, kind: str) -> Column:
    """Hits as spans; runs of the battery also carry their p-value step and length band."""
    def span(hit: Column) -> Column:
        if kind == "random":
            step = F.least(F.floor(_evidence(hit["value"]) * P_STEPS_PER_DECADE), F.lit(LAST_P_STEP)).cast("int")
            band = F.floor(F.log2(F.length(hit["value"]))).cast("int")
        else:
            step, band = F.lit(None).cast("int"), F.lit(None).cast("int")
        return F.struct(hit["start"].alias("start"), F.lit(KINDS.index(kind)).alias("rank"), F.lit(kind).alias("kind"),
                        hit["end"].alias("end"), hit["extra"].alias("extra"), step.alias("step"), band.alias("band"))

    return F.transform(hits, span).cast(SPAN)


def _count_before(points: Column, limits: Column, or_at: bool) -> Column:
    """For each limit, the number of points before it, or also at it; both arrays ascend.

    In a sorted merge of both, a limit's place less the number of limits before it is that count.
    """
    merged = F.array_sort(F.concat(
        F.transform(points, lambda p: F.struct(p.alias("at"), F.lit(1).alias("side"))),
        F.transform(limits, lambda p: F.struct(p.alias("at"), F.lit(2 if or_at else 0).alias("side")))))
    places = F.transform(merged, lambda m, i: F.struct(m["side"].alias("side"), i.alias("place")))
    return F.transform(F.filter(places, lambda p: p["side"] != 1), lambda p, i: p["place"] - i)


def _unnamed(runs: Column, named: Column) -> Column:
    """What the pattern spans leave of each run, as hits; pieces shorter than a run are dropped.

    Spans are in order of their starts but may overlap, so a piece begins after the furthest end before it.
    """
    def counted(both: Column) -> Column:
        runs, starts, reached = both["runs"], both["starts"], both["reached"]
        first = _count_before(reached, F.transform(runs, lambda r: r["start"]), or_at=True)
        last = _count_before(starts, F.transform(runs, lambda r: r["end"]), or_at=False)
        return _with(F.struct(both.alias("both"), first.alias("first"), last.alias("last")), cut)

    def cut(known: Column) -> Column:
        starts, reached = known["both"]["starts"], known["both"]["reached"]

        def pieces(run: Column, at: Column) -> Column:
            # Bytes, since a slice of them does not read the run from its beginning.
            return _with(F.struct(run.alias("run"), run["value"].cast("binary").alias("bytes")), lambda held: F.filter(
                F.transform(F.sequence(F.get(known["first"], at), F.get(known["last"], at)), lambda i: piece(held, i, at)),
                lambda p: p["end"] - p["start"] >= RUN_LENGTH))

        def piece(held: Column, i: Column, at: Column) -> Column:
            run = held["run"]
            start = F.greatest(run["start"], F.get(reached, i - 1))
            end = F.when(i < F.get(known["last"], at), F.get(starts, i)).otherwise(run["end"])
            value = F.substring(held["bytes"], (start - run["start"] + 1).cast("int"), F.greatest(end - start, F.lit(0)).cast("int"))
            return F.struct(start.alias("start"), end.alias("end"), run["extra"].alias("extra"), value.cast("string").alias("value"))

        return F.flatten(F.transform(known["both"]["runs"], pieces))

    def placed(spans: Column) -> Column:
        return F.struct(runs.alias("runs"), F.transform(spans, lambda s: s["start"]).alias("starts"),
                        _running(F.transform(spans, lambda s: s["end"]), F.greatest).alias("reached"))

    return F.when(F.size(runs) == 0, runs).otherwise(_with(_with(named, placed), counted))


def _with_candidates(docs: DataFrame) -> DataFrame:
    """``doc`` (the whole input row), its pattern spans ``named`` and the runs to test, ``tested``.

    Pattern spans are cut out of the runs, since they are reported already; what is left of a run is tested.
    """
    text = F.coalesce(F.col("doc.text").cast("string"), F.lit(""))
    assigned = F.filter(_hits(text, ASSIGNMENT), lambda hit: F.length(F.regexp_extract(hit["value"], ASSIGNMENT, 1))
                        >= ASSIGNED_LENGTH)
    named = F.concat(_spans(assigned, "assign"), _spans(_hits(text, ACCESS_KEY), "access"), _spans(_hits(text, HEX), "hex"))
    found = (docs.select(F.struct("*").alias("doc"))
             .select("doc", F.array_sort(named).alias("named"), _hits(text, RUN).alias("runs")))
    free = found.select("doc", "named", _unnamed(F.col("runs"), F.col("named")).alias("free"))
    return free.select("doc", "named", _spans(F.col("free"), "random").alias("tested"))


def discovery_limits(tested: DataFrame, rate: float = FALSE_DISCOVERY_RATE) -> dict[int, int]:
    """Per length band, the least p-value step at which at most ``rate`` of the accepted runs are expected to be text.

    Benjamini and Hochberg's rule over counted p-values: accept down to the largest p with
    p * runs <= rate * runs at or below p.  Bands are powers of two, so the result has a few dozen rows.
    """
    counts = tested.select(F.explode("tested").alias("s")).groupBy("s.band", "s.step").agg(F.count("*").alias("n"))
    band = Window.partitionBy("band")
    ranked = counts.withColumn("total", F.sum("n").over(band)).withColumn(
        "accepted", F.sum("n").over(band.orderBy(F.col("step").desc())))
    p = F.pow(F.lit(10.0), -F.col("step") / P_STEPS_PER_DECADE)
    limits = ranked.where(p * F.col("total") <= rate * F.col("accepted")).groupBy("band").agg(F.min("step").alias("step"))
    return {row["band"]: row["step"] for row in limits.collect()}


def _accepted(limits: dict[int, int]) -> Column:
    """All spans of a document in order: pattern spans and the runs that pass the limits."""
    if not limits:
        return F.col("named")
    least = F.create_map(*[F.lit(v) for pair in limits.items() for v in pair])
    passed = F.filter("tested", lambda s: F.coalesce(s["step"] >= F.try_element_at(least, s["band"]), F.lit(False)))
    return F.array_sort(F.concat("named", passed))


def find_secrets(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``secrets``, its spans (start, end, kind) in whole texts by start, one row per document.

    Null and empty texts have no secrets.  Spans of different patterns may overlap.
    """
    tested = stage(_with_candidates(docs.select("doc_id", "text")).select("doc.doc_id", "named", "tested"), "secrets")
    return tested.select("doc_id", _accepted(discovery_limits(tested)).alias("secrets"))


def mask_secrets(docs: DataFrame, mask: str = "[secret]") -> DataFrame:
    """The documents with every secret in ``text`` replaced by ``mask``; overlapping secrets become one mask.

    Other columns stay as they are, except that ``n_chars``, where present, follows the new text.
    Texts without secrets, null included, are unchanged.  Limits are computed over all documents first;
    the texts are then scanned again in place, so no text is moved between executors.
    """
    limits = discovery_limits(stage(_with_candidates(docs.select("text")).select("tested"), "tested-runs"))
    marked = _with_candidates(docs).select("doc", _accepted(limits).alias("secrets"))
    text = F.col("doc.text").cast("string")

    def between(held: Column) -> Column:
        # Places in bytes, since a slice of bytes does not read the text from its beginning.
        reached, data = held["reached"], held["bytes"]

        def part(span: Column, i: Column) -> Column:
            done, at = F.coalesce(F.get(reached, i - 1), F.lit(0)), span["start"] + span["extra"]
            before = F.substring(data, (done + 1).cast("int"), F.greatest(at - done, F.lit(0)).cast("int")).cast("string")
            return F.when(at >= done, F.concat(before, F.lit(mask))).otherwise("")

        rest = F.substring(data, (F.element_at(reached, -1) + 1).cast("int"), F.length(data)).cast("string")
        return F.concat(F.array_join(F.transform(held["secrets"], part), ""), rest)

    masked = _with(F.col("secrets"), lambda spans: _with(F.struct(
        spans.alias("secrets"), text.cast("binary").alias("bytes"),
        _running(F.transform(spans, lambda s: s["end"] + s["extra"]), F.greatest).alias("reached")), between))
    result = marked.select("doc", F.when(F.size("secrets") > 0, masked).otherwise(text).alias("_masked"))
    changed = {"text": F.col("_masked"), "n_chars": F.length("_masked").cast("long")}
    return result.select(*[changed[c].alias(c) if c in changed else F.col("doc").getField(c).alias(c) for c in docs.columns])


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"),
                                                                 s["end"].cast("string"))), ",")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: how many secrets each pattern found, a digest of those, and all spans as text."""
    found = find_secrets(read_table(spark, data_dir, "documents"))
    kinds = F.transform("secrets", lambda s: s["kind"])
    counts = [F.size(F.filter(kinds, F.lit(kind).eqNullSafe)).cast("long").alias(f"n_{kind}") for kind in KINDS]
    base = F.filter("secrets", lambda s: s["kind"] != "random")
    return found.select("doc_id", *counts[:3], F.sha2(_listed(base), 256).alias("base_sha256"),
                        _listed(F.col("secrets")).alias("spans"), counts[3])


def mask_document_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with secrets masked in their texts."""
    return mask_secrets(docs)
