"""Judge web pages by their address alone, before anything is fetched or parsed.

A short list of rules settles the addresses that it names. All others are judged by
logistic regression on hashed character n-grams of host and path, trained from a small
table of labelled addresses. Both run inside Spark's own operators, without a shuffle.
"""

from __future__ import annotations

import string
from functools import reduce

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, NGram, Normalizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ALLOW, BLOCK = "allow", "block"
#: Letters of an n-gram, and places that n-grams are hashed to.
LETTERS, PLACES = 4, 1 << 16

_ADDRESS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def host(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, with A-Z in lower case."""
    found = F.coalesce(F.regexp_extract(url, _ADDRESS, 1), F.lit(""))
    return F.translate(found, string.ascii_uppercase, string.ascii_lowercase)


def path(url: Column) -> Column:
    """What follows the host, up to a ``?`` or ``#``."""
    return F.coalesce(F.regexp_extract(url, _ADDRESS, 2), F.lit(""))


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule that fits an address, as a struct of ``rule`` and ``verdict``; else null.

    A rule such as ``example.com/en/`` fits its host and all subdomains if the address's
    path starts with the rule's. Among rules of equal length the longer host wins. Every
    address is compared with all rules, so keep them to the exceptions that need one.
    """
    fits = []
    for rule in sorted(rules, key=lambda r: (-len(r), -r.index("/"), r)):
        name, start = rule[:rule.index("/")], rule[rule.index("/"):]
        named = (host == name) | host.endswith(f".{name}")
        fits.append((named & path.startswith(start), F.struct(F.lit(rule).alias("rule"), F.lit(rules[rule]).alias("verdict"))))
    nothing = F.lit(None).cast("struct<rule:string,verdict:string>")
    return reduce(lambda longer, fit: F.when(fit[0], fit[1]).otherwise(longer), reversed(fits), nothing)


def _letters(url: Column) -> Column:
    return F.split(F.concat(F.lit("."), host(url), path(url)), "")


def train(labelled: DataFrame, url_col: str = "url", label_col: str = "unwanted") -> PipelineModel:
    """A model fitted on addresses labelled 1 (unwanted) or 0; rows with another label are ignored.

    An empty address of each kind is added with little weight. So a table without rows, or
    with rows of one kind, gives a model too, and an address that shares nothing with the
    labelled ones is judged by how common unwanted ones are among them.
    """
    rows = labelled.where(F.col(label_col).isin(0, 1)).select(
        _letters(F.col(url_col)).alias("letters"), F.col(label_col).cast("double").alias("label"), F.lit(1.0).alias("weight"))
    either = labelled.sparkSession.range(2).select(
        F.array(F.lit(".")).alias("letters"), F.col("id").cast("double").alias("label"), F.lit(0.1).alias("weight"))
    return Pipeline(stages=[
        NGram(n=LETTERS, inputCol="letters", outputCol="grams"),
        HashingTF(numFeatures=PLACES, binary=True, inputCol="grams", outputCol="counts"),
        Normalizer(inputCol="counts", outputCol="features"),
        LogisticRegression(regParam=0.001, standardization=False, weightCol="weight"),
    ]).fit(rows.unionByName(either))


def judge(df: DataFrame, model: PipelineModel, rules: dict[str, str] | None = None, url_col: str = "url",
          out_col: str = "address") -> DataFrame:
    """Add a struct column with ``host``, ``path``, ``rule``, ``verdict`` and ``unwanted``.

    ``verdict`` is the rule's where one fits, else ``block`` if the model finds the
    address unwanted with a probability (``unwanted``) above one half. A null address, or
    one without ``://``, has an empty host and path, fits no rule and gets the model's
    base rate. Rows stay as they are, repeated ones too; a column that is already named
    ``out_col`` is replaced.
    """
    rows = df.select(F.struct(*[F.col(f"`{c}`") for c in df.columns]).alias("row"), F.col(url_col).alias("url"))
    scored = model.transform(rows.withColumn("letters", _letters(F.col("url")))).select(
        "row", host(F.col("url")).alias("host"), path(F.col("url")).alias("path"),
        vector_to_array("probability")[1].alias("unwanted"))
    ruled = scored.withColumn("ruled", matching_rule(F.col("host"), F.col("path"), rules or {}))
    learned = F.when(F.col("unwanted") > 0.5, BLOCK).otherwise(ALLOW)
    found = F.struct("host", "path", F.col("ruled.rule").alias("rule"),
                     F.coalesce("ruled.verdict", learned).alias("verdict"), "unwanted")
    return ruled.select("row", found.alias("found")).select(
        *[F.col(f"row.`{c}`") for c in df.columns if c != out_col], F.col("found").alias(out_col))
