"""URL filter: host and path rules first, boosted trees on lexical features for the rest.

The rules label the URLs they fit.  A gradient-boosted tree model learns from
those labels how blocked URLs look (length, depth, digits, entropy, parameters
and how often their host suffix is blocked) and judges the URLs no rule fits.
Everything runs as DataFrame expressions and MLlib.
"""

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from placewise.llm.common import saved, table

#: Verdict, host and path of each rule.
RULES = [
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
]
#: Labelled URLs the model is trained on, about; beyond that an even sample of them.
TRAINING_ROWS = 20_000
FEATURES = ["url_length", "host_length", "path_length", "depth", "labels", "hyphens", "digit_ratio", "entropy", "parameters", "suffix_blocked"]


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host with A-Z lower-cased, and path; both empty for null or without ``://``."""
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.expr("substring(url, instr(url, '://') + 3)")).otherwise("")
    host = F.regexp_extract(rest, r"^([^/?#]*)", 1)
    lower = F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return lower, F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def matching_rule(rules: list[tuple[str, str, str]]) -> Column:
    """``(rule, verdict)`` of the longest rule that fits the host or a parent domain and the path; else null."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for verdict, host, path in sorted(rules, key=lambda r: len(r[1] + r[2])):
        fits = ((F.col("host") == host) | F.col("host").endswith("." + host)) & F.col("path").startswith(path)
        found = F.when(fits, F.struct(F.lit(host + path).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def _lexical(df: DataFrame) -> DataFrame:
    url = F.coalesce("url", F.lit(""))
    size = F.greatest(F.length(url), F.lit(1)).cast("double")

    def term(total: Column, char: Column) -> Column:
        share = (F.length(url) - F.length(F.replace(url, char, F.lit("")))) / size
        return total - F.when(share > 0, share * F.log2(share)).otherwise(0.0)

    return df.select(
        "*",
        F.length(url).cast("double").alias("url_length"),
        F.length("host").cast("double").alias("host_length"),
        F.length("path").cast("double").alias("path_length"),
        (F.length("path") - F.length(F.replace("path", F.lit("/"), F.lit("")))).cast("double").alias("depth"),
        F.size(F.split("host", r"\.")).cast("double").alias("labels"),
        (F.length(url) - F.length(F.replace(url, F.lit("-"), F.lit("")))).cast("double").alias("hyphens"),
        (F.length(F.regexp_replace(url, "[^0-9]", "")) / size).alias("digit_ratio"),
        F.aggregate(F.array_distinct(F.split(url, "")), F.lit(0.0), term).alias("entropy"),
        (F.length(url) - F.length(F.translate(url, "=&", ""))).cast("double").alias("parameters"),
        F.substring_index("host", ".", -1).alias("suffix"))


def filter_urls(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", rules: list = RULES,
                training_rows: int = TRAINING_ROWS) -> DataFrame:
    """One row per URL: ``id, host, path, rule, verdict, block_score``.

    ``block_score`` is the model's probability of a block, also where a rule
    decides.  If the rules label no URL, or all alike, there is nothing to
    learn: the others then get the one verdict seen, or ``allow``.  Null and
    empty URLs are judged by their (zero) features; repeated rows are judged
    alike.  Other columns are ignored.
    """
    base = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"))
    host, path = url_parts(F.col("url"))
    base = _lexical(base.select("id", "url", host.alias("host"), path.alias("path")).withColumn("by_rule", matching_rule(rules)))
    base = base.withColumn("label", (F.col("by_rule.verdict") == "block").cast("double"))

    suffixes = saved(base.groupBy("suffix").agg(F.count("label").alias("n"), F.coalesce(F.sum("label"), F.lit(0.0)).alias("blocked")), "suffixes")
    total = suffixes.agg(F.sum("n"), F.sum("blocked")).first()
    n, blocked = (total[0] or 0), (total[1] or 0.0)
    prior = blocked / n if n else 0.0
    rates = suffixes.select("suffix", ((F.col("blocked") + prior) / (F.col("n") + 1)).alias("suffix_blocked"))
    rows = base.join(rates, "suffix", "left")
    kept = ["id", "host", "path", F.col("by_rule.rule").alias("rule")]
    if not 0 < blocked < n:
        other = F.lit("block" if n and blocked == n else "allow")
        return rows.select(*kept, F.coalesce("by_rule.verdict", other).alias("verdict"), F.lit(prior).alias("block_score"))

    share = int(min(1.0, training_rows / n) * 1_000_000)
    sample = rows.where(F.col("label").isNotNull() & (F.pmod(F.xxhash64("id"), F.lit(1_000_000)) < max(share, 1))).select("label", *FEATURES)
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features")
    model = GBTClassifier(maxIter=20, maxDepth=4, stepSize=0.2, seed=7).fit(assembler.transform(saved(sample, "labelled-urls")))
    judged = model.transform(assembler.transform(rows))
    return judged.select(
        *kept,
        F.coalesce("by_rule.verdict", F.when(F.col("prediction") == 1, "block").otherwise("allow")).alias("verdict"),
        vector_to_array("probability")[1].alias("block_score"))


def judge_page_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdicts on every URL of the pages table."""
    return filter_urls(table(spark, data_dir, "pages")).withColumnRenamed("id", "page_id")
