"""Reject poor documents by simple measures, with cutoffs that provably spare good ones."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripline.llm.text import SPACE, whole, word_windows, words

SYMBOLS = "#*$%&|<>"
# Words of a window that counts as repeated when it stands in the text twice.
REPEAT_WINDOW = 8


@dataclass(frozen=True)
class Rule:
    """A measure whose high values mark poor text, and the cutoffs to choose from, fixed before any label is seen."""

    name: str
    measure: str
    cutoffs: tuple[float, ...]


_SHARES = tuple(round(0.02 * i, 2) for i in range(1, 51))

RULES = (
    Rule("symbols", "n_symbols / n_words", _SHARES + (1.5, 2.0, 3.0)),
    Rule("repeated_words", "n_repeat_words / n_words", _SHARES),
    Rule("repeated_lines", "n_dup_lines / n_lines", _SHARES),
    Rule("capitals", "n_capitals / word_chars", _SHARES),
    Rule("word_length", "word_chars / n_words", tuple(float(i) for i in range(5, 41))),
)

# Documents are judged against others of about their length: upper bounds in words; the last stratum is open.
LENGTH_STRATA = (150, 600)


def text_measures(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the measures that the rules use: all whole numbers, 0 for a null or empty text but for ``n_lines``, which is 1.

    ``n_dup_lines`` counts lines with a word that equal an earlier line,
    ``n_repeat_words`` the words inside any 8-word window that the text holds
    twice or more. Input columns of the same names are replaced.
    """
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_capitals")
    columns = [c for c in docs.columns if c not in names]
    body = whole(text)
    out = docs.select(*columns, words(body).alias("_words"), F.split(body, "\n").alias("_lines"))
    out = out.withColumn("_windows", word_windows("_words", REPEAT_WINDOW))
    repeats = F.size(F.array_distinct("_windows")) < F.size("_windows")
    placed = F.transform("_windows", lambda h, i: F.struct(h.alias("h"), i.alias("i")))
    out = out.withColumn("_placed", F.when(repeats, F.sort_array(placed)))

    def twice(x: Column, k: Column) -> Column:
        before = F.when(k > 0, F.get("_placed", k - 1)["h"])
        return F.coalesce(x["h"] == before, F.lit(False)) | F.coalesce(x["h"] == F.get("_placed", k + 1)["h"], F.lit(False))

    out = out.withColumn("_starts", F.sort_array(F.transform(F.filter("_placed", twice), lambda x: x["i"])))
    # each window adds the words up to the start of the next one, and at most its own
    covered = F.transform("_starts", lambda i, k: F.least(F.coalesce(F.get("_starts", k + 1) - i, F.lit(REPEAT_WINDOW)), F.lit(REPEAT_WINDOW)))
    spoken = F.filter("_lines", lambda x: F.btrim(x, F.lit(SPACE)) != "")
    measures = {
        "n_words": F.size("_words"),
        "word_chars": F.length(F.translate(body, SPACE, "")),
        "n_symbols": F.length(body) - F.length(F.translate(body, SYMBOLS, "")),
        "n_dup_lines": F.size(spoken) - F.size(F.array_distinct(spoken)),
        "n_repeat_words": F.coalesce(F.aggregate(covered, F.lit(0), lambda a, x: a + x), F.lit(0)),
        "n_lines": F.size("_lines"),
        "n_capitals": F.length(body) - F.length(F.translate(body, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "")),
    }
    return out.select(*columns, *[m.cast("long").alias(n) for n, m in measures.items()])


def base_failed() -> Column:
    """Under 20 words, or more than 30 % of the words inside repeated windows."""
    return (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))


def length_stratum() -> Column:
    out = F.lit(len(LENGTH_STRATA))
    for i, most in reversed(list(enumerate(LENGTH_STRATA))):
        out = F.when(F.col("n_words") < most, i).otherwise(out)
    return out


def log_gamma(x: Column) -> Column:
    """Logarithm of the gamma function for x >= 1, by Stirling's series from x + 8 on; exact to about 1e-13."""
    shift = F.lit(0.0)
    for i in range(8):
        shift = shift + F.log(x + i)
    y = x + 8
    series = 1 / (12 * y) - 1 / (360 * y**3) + 1 / (1260 * y**5)
    return (y - 0.5) * F.log(y) - y + 0.9189385332046727 + series - shift


def binomial_tail(k: str, n: str, p: float) -> Column:
    """Chance of at most ``k`` hits in ``n`` tries of chance ``p``, for k <= n * p; 1 for a larger k.

    Adds the exact terms from k down to 0, leaving out those too small to change
    a double, so the number of terms grows with the root of n * p only.
    """
    hits, tries = F.col(k).cast("double"), F.col(n).cast("double")
    first = log_gamma(tries + 1) - log_gamma(hits + 1) - log_gamma(tries - hits + 1) + hits * F.log(F.lit(p)) + (tries - hits) * F.log1p(F.lit(-p))
    terms = F.least(F.col(k), F.ceil(12 * F.sqrt(tries * p) + 60)).cast("int")

    def add(a: Column, i: Column) -> Column:
        from_top = hits - i
        term = a["term"] * (from_top + 1) * (1 - p) / ((tries - from_top) * p)
        return F.struct(term.alias("term"), (a["sum"] + term).alias("sum"))

    steps = F.when(terms > 0, F.sequence(F.lit(1), terms)).otherwise(F.array().cast("array<int>"))
    total = F.aggregate(steps, F.struct(F.lit(1.0).alias("term"), F.lit(1.0).alias("sum")), add)["sum"]
    return F.when(hits > tries * p, F.lit(1.0)).otherwise(F.least(F.exp(first) * total, F.lit(1.0)))


def certified_cutoffs(labelled: DataFrame, max_false_rejection: float = 0.05, error: float = 0.05) -> DataFrame:
    """For each rule and length stratum the cutoff to use, if labelled documents prove one safe.

    ``labelled`` has the measures and ``good`` (boolean). The good documents of a
    stratum are a holdout for its cutoffs: one is safe if so few of them exceed it
    that, by the exact binomial bound, at most ``max_false_rejection`` / rules of
    all good documents do. Cutoffs are tried from the most lenient on and
    stop at the first unsafe one, which needs no correction; rules and strata
    share ``error`` equally (Bonferroni). So with chance 1 - ``error``, the rules
    together reject at most ``max_false_rejection`` of the good documents in every
    stratum. Of the safe cutoffs, the one with the best balance of poor over good
    documents rejected is used, the most lenient of equals, and none that rejects
    no poor document. Returns rule, stratum and cutoff, a row for each that has one.
    """
    share = max_false_rejection / len(RULES)
    level = error / (len(RULES) * (len(LENGTH_STRATA) + 1))
    tried = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(r.name).alias("rule"),
                    F.array(*map(F.lit, r.cutoffs)).alias("cutoffs"),
                    F.coalesce(F.expr(f"try_divide(double({r.measure.split(' / ')[0]}), {r.measure.split(' / ')[1]})"), F.lit(0.0)).alias("value"),
                )
                for r in RULES
            ]
        )
    )
    counts = (
        labelled.select("good", length_stratum().alias("stratum"), tried.alias("t"))
        .select("good", "stratum", "t.*")
        # equal rows are added up before cutoffs are laid against them
        .groupBy("stratum", "rule", "cutoffs", "good", F.size(F.filter("cutoffs", lambda c: c < F.col("value"))).alias("passed"))
        .agg(F.count("*").alias("n"))
        .select("stratum", "rule", "good", "passed", "n", F.posexplode("cutoffs").alias("step", "cutoff"))
        .groupBy("stratum", "rule", "step", "cutoff")
        .agg(
            F.sum(F.when(F.col("good"), F.col("n")).otherwise(0)).alias("good_docs"),
            F.sum(F.when(F.col("good") & (F.col("passed") > F.col("step")), F.col("n")).otherwise(0)).alias("good_out"),
            F.sum(F.when(~F.col("good") & (F.col("passed") > F.col("step")), F.col("n")).otherwise(0)).alias("poor_out"),
        )
    )
    # fewer good documents exceed a higher cutoff, so the safe ones are just those before the first unsafe one
    safe = counts.where((F.col("good_docs") > 0) & (F.col("poor_out") > F.col("good_out"))).where(binomial_tail("good_out", "good_docs", share) <= level)
    best = F.max(F.struct((F.col("poor_out") - F.col("good_out")).alias("gain"), "cutoff"))
    return safe.groupBy("rule", "stratum").agg(best.alias("b")).select("rule", "stratum", F.col("b.cutoff").alias("cutoff"))


def reject_poor(measured: DataFrame, labels: DataFrame, doc_id: str = "doc_id") -> DataFrame:
    """Add ``base_failed`` and ``kept`` to documents with their measures.

    Store ``measured`` (a checkpoint or a written table) before: its expressions
    are costly, and a filter on the verdict would repeat them many times.

    ``labels`` has the document's id and ``quality`` (1 good, 0 poor); labels of
    other documents and null ones are left out, and an id with several
    labels counts with each. Without enough labels to prove a cutoff safe, only
    the fixed rule rejects. The cutoffs, at most one for each rule and stratum,
    go through the driver; everything else stays in Spark.
    """
    marks = labels.where("quality IS NOT NULL").select(F.col(doc_id).alias("_id"), (F.col("quality") == 1).alias("good"))
    labelled = measured.drop("good").where(~base_failed()).join(marks, F.col(doc_id) == F.col("_id"))
    measures = {r.name: r.measure.split(" / ") for r in RULES}
    rejected = base_failed()
    for row in certified_cutoffs(labelled).collect():
        above, below = measures[row["rule"]]
        rejected = rejected | ((length_stratum() == row["stratum"]) & (F.col(above) > row["cutoff"] * F.col(below)))
    return measured.withColumn("base_failed", base_failed()).withColumn("kept", ~rejected)
