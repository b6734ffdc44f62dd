"""Document quality from a classifier and from what is known of the site.

A logistic regression on surface measures gives each document's own evidence. Documents of
one host, and of one path on it, tend to be alike, so their mean evidence is a second
opinion. For small groups that mean says little: it is shrunk towards that of the level above,
a path's towards its host's and a host's towards the whole corpus. How strongly is estimated from the
groups themselves (empirical Bayes): the more their means differ beyond chance, the less.

Null and empty texts have all measures zero. Rows without host or path form a group of their own.
If no label was given, or all are equal, the classifier's evidence is that share for every document.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorium.llm.quality_rules import count_capitals, count_symbols, word_chars, words
from sensorium.llm.sampling import bounded_sample
from sensorium.llm.storage import stored

MEASURES = ("length", "symbols", "capitals", "variety", "word_length")


def surface_measures(text: Column, word_list: Column) -> list[Column]:
    """The columns of ``MEASURES``: log word count, then shares and a mean per word."""
    count = F.greatest(F.size(word_list), F.lit(1))
    shares = (
        F.log1p(F.size(word_list)),
        F.least(count_symbols(text) / count, F.lit(3.0)),
        count_capitals(text) / F.greatest(word_chars(word_list), F.lit(1)),
        F.size(F.array_distinct(word_list)) / F.sqrt(count),
        F.least(word_chars(word_list) / count, F.lit(30.0)),
    )
    return [share.cast("double").alias(name) for name, share in zip(MEASURES, shares, strict=True)]


def _measured(documents: DataFrame, text: str, *others: Column) -> DataFrame:
    split = documents.select(*others, F.col(text).alias("text"), words(F.col(text)).alias("words"))
    rest = [name for name in split.columns if name not in ("text", "words")]
    measured = split.select(*rest, *surface_measures(F.col("text"), F.col("words")))
    return VectorAssembler(inputCols=list(MEASURES), outputCol="measures").transform(measured).drop(*MEASURES)


def learn_quality(
    documents: DataFrame, labels: DataFrame, text: str = "text", label: str = "quality", key: str = "doc_id", max_documents: int = 20_000
) -> LogisticRegressionModel | float:
    """Fit on about ``max_documents`` labelled documents at most; only a share if there is one class."""
    known = labels.select(F.col(key).alias("doc_id"), F.col(label).cast("double").alias("label")).dropna().dropDuplicates(["doc_id"])
    sample = F.broadcast(bounded_sample(known, max_documents))
    texts = documents.select(F.col(key).alias("doc_id"), F.col(text).alias("text")).join(sample, "doc_id")
    train = stored(_measured(texts, "text", F.col("label")), "labelled_measures")
    share, classes = train.agg(F.mean("label"), F.count_distinct("label")).first()
    if classes < 2:
        return 0.5 if share is None else float(share)
    return LogisticRegression(featuresCol="measures", labelCol="label", regParam=1e-4, maxIter=50).fit(train)


def shrunk_means(groups: DataFrame, by: list[str], prior: Column) -> DataFrame:
    """``groups`` (sum ``total`` of ``n`` values between 0 and 1) with ``mean`` shrunk towards ``prior``.

    ``weight`` is the number of documents that the mean stands for. The prior counts as many documents as fit the spread of the groups' means.
    """
    mean, spread = F.col("total") / F.col("n"), prior * (1 - prior)
    # Chance alone spreads the mean of n documents by spread / n.
    sums = groups.agg(F.sum(F.col("n") * (mean - prior) ** 2), F.sum(spread), F.sum(F.col("n") * spread)).first()
    seen, chance, scale = (value or 0.0 for value in sums)
    between = max((seen - chance) / scale, 1e-4) if scale else 1e-4
    strength = F.lit(min(1 / between, 1e4))
    weight = (F.col("n") + strength).alias("weight")
    return groups.select(*by, ((F.col("total") + strength * prior) / weight).alias("mean"), weight)


def score_quality(
    documents: DataFrame,
    model: LogisticRegressionModel | float,
    host: Column,
    path: Column,
    text: str = "text",
    key: str = "doc_id",
    threshold: float = 0.5,
) -> DataFrame:
    """``doc_id``, ``evidence``, ``site`` (the path's shrunk mean), ``score`` and ``kept`` of every document.

    The score moves the evidence's log odds by how far the site's are from the corpus's. A document's
    own evidence has no part in its site's mean.
    """
    measured = _measured(documents, text, F.col(key).alias("doc_id"), F.coalesce(host, F.lit("")).alias("host"), F.coalesce(path, F.lit("")).alias("path"))
    if isinstance(model, float):
        judged = measured.withColumn("evidence", F.lit(model))
    else:
        judged = model.transform(measured).withColumn("evidence", F.get(vector_to_array("probability"), F.lit(1)))
    judged = stored(judged.select("doc_id", "host", "path", "evidence"), "evidence")
    paths = stored(judged.groupBy("host", "path").agg(F.sum("evidence").alias("total"), F.count("*").alias("n")), "paths")
    total, n = paths.agg(F.sum("total"), F.sum("n")).first()
    overall = F.lit(min(max(total / n, 1e-6), 1 - 1e-6) if n else 0.5)
    hosts = paths.groupBy("host").agg(F.sum("total").alias("total"), F.sum("n").alias("n"))
    hosts = shrunk_means(hosts, ["host"], overall).select("host", F.col("mean").alias("host_mean"))
    sites = stored(shrunk_means(paths.join(hosts, "host"), ["host", "path"], F.col("host_mean")), "sites")

    def log_odds(share: Column) -> Column:
        share = F.greatest(F.least(share, F.lit(1 - 1e-9)), F.lit(1e-9))
        return F.log(share / (1 - share))

    others = (F.col("mean") * F.col("weight") - F.col("evidence")) / (F.col("weight") - 1)
    placed = judged.join(sites, ["host", "path"]).withColumn("site", others)
    score = 1 / (1 + F.exp(-(log_odds(F.col("evidence")) + log_odds(F.col("site")) - log_odds(overall))))
    scored = placed.select("doc_id", "evidence", "site", score.alias("score"))
    return scored.withColumn("kept", F.col("score") >= threshold)
