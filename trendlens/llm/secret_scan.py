"""Secrets in documents, with a random forest that removes false findings.

Two forms are candidates: any run of 16 or more key characters that holds a
digit or a capital after its first character, and any value of six or more
characters that is assigned to a name such as password or api_key. Keys and
tokens are among them, but so are card numbers, parts of paths, checksums and
shouted words. The forest tells them apart by length,
by how the characters change between kinds, by how much of the candidate is
made of known words, and by the path and words around it. It learns from
findings that people or known formats have labelled.
"""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MIN_LENGTH = 16
CONTEXT_CHARS = 48
MIN_VALUE_LENGTH = 6
_KEY = "A-Za-z0-9+/_-"
KEY_RUN = rf"(?<![{_KEY}])(?=[A-Za-z+/_-]*[0-9]|[A-Z+/_-]{{{MIN_LENGTH},}}|[{_KEY}]+[A-Z])[{_KEY}]{{{MIN_LENGTH},}}"
NAMES = (r"(?i:pass(?:word|wd|phrase)?|pwd|secret|token|api[_-]?key|access[_-]?key|credentials?"
         r"|auth(?!ors?\b)|private|bearer)")
# A name with what belongs to it, the sign that assigns, a type of authorization and an opening quote.
ASSIGNED = (rf"(?<![\w.-])[\w.-]*?{NAMES}[\w.-]*+[\\\"'`\]]{{0,4}}\s{{0,9}}(?:=>|:=|[=:])\s{{0,9}}"
            r"(?:\\?[\"'`])?+(?:(?i:bearer|basic|token)\s{1,9}+)?+")
# In quotes a value may hold blanks, unless a key stands among its words; that key is then found by itself.
_QUOTED = "|".join(rf"(?<={q})(?![^{q}\n]*\s{KEY_RUN})[^{q}\n]{{{MIN_VALUE_LENGTH - 1},}}[^{q}\\\n](?=\\?{q})" for q in "\"'`")
# Elsewhere it ends at a blank, at closing marks before one, at a closing tag and where the next name is assigned.
_END = r"[\\\"'`)\]},;.]{0,4}(?:\s|$)|[\\\"'`]{0,2}[&;,][\\\"'`]{0,2}[\w.-]{1,40}[\\\"'`]{0,2}[=:]|</"
_UNQUOTED = rf"(?:(?!{_END})\S){{{MIN_VALUE_LENGTH},}}+"
CANDIDATE = rf"({ASSIGNED})(?:{_QUOTED}|{_UNQUOTED})|{KEY_RUN}"
FEATURES = ["length", "digits", "capitals", "changes", "distinct", "known_words", "symbols", "in_path", "named", "assigned"]


def find_candidates(docs: DataFrame) -> DataFrame:
    """(doc_id, nth, candidate, before, after): every candidate of (doc_id, text) in order, with the text around it.

    Null texts have none. Repeated rows give repeated candidates.
    """
    found = docs.where(F.col("text").rlike(CANDIDATE)).select(
        "doc_id", F.regexp_extract_all("text", F.lit(CANDIDATE), 0).alias("found"),
        F.regexp_extract_all("text", F.lit(CANDIDATE), 1).alias("names"), F.split("text", CANDIDATE).alias("between"))
    # The name that a value is assigned to is part of the text before the value.
    found = found.select(
        "doc_id", F.zip_with("found", "names", lambda x, name: F.substring(x, F.length(name) + 1, F.length(x))).alias("candidates"),
        F.zip_with("between", "names", lambda x, name: F.concat(x, F.coalesce(name, F.lit("")))).alias("between"))
    between = F.transform("between", lambda x: F.struct(F.left(x, F.lit(CONTEXT_CHARS)).alias("head"),
                                                        F.right(x, F.lit(CONTEXT_CHARS)).alias("tail")))
    each = F.arrays_zip("candidates", F.slice("between", 1, F.size("candidates")).alias("lead"),
                        F.slice("between", 2, F.size("candidates")).alias("follow"))
    return found.withColumn("between", between).select("doc_id", F.posexplode(each).alias("nth", "x")).select(
        "doc_id", "nth", F.col("x.candidates").alias("candidate"), F.col("x.lead.tail").alias("before"),
        F.col("x.follow.head").alias("after"))


def with_features(findings: DataFrame, words: DataFrame) -> DataFrame:
    """Adds the columns FEATURES to findings; `words` has known words, in lower case, in its column `word`."""
    c, n = F.col("candidate"), F.length("candidate")
    parts = (findings.select("candidate").distinct()
             .select(F.col("candidate").alias("_of"), F.explode(
                 F.regexp_extract_all(F.lower("candidate"), F.lit("[a-z]{3,}"), 0)).alias("_part")))
    known = parts.join(words.select(F.col("word").alias("_part")).distinct(), "_part").groupBy("_of").agg(
        F.sum(F.length("_part")).alias("_known"))
    before = F.coalesce("before", F.lit(""))
    return findings.join(known, c == F.col("_of"), "left").withColumns({
        "length": n.cast("double"),
        "digits": F.regexp_count(c, F.lit("[0-9]")) / n,
        "capitals": F.regexp_count(c, F.lit("[A-Z]")) / n,
        "changes": F.regexp_count(c, F.lit("[a-z](?![a-z])|[A-Z](?![A-Z])|[0-9](?![0-9])")) / n,
        "distinct": F.size(F.array_distinct(F.split(c, ""))) / n,
        "known_words": F.coalesce("_known", F.lit(0)) / n,
        "symbols": F.regexp_count(c, F.lit("[^A-Za-z0-9]")) / n,
        "in_path": (c.contains("/") | before.rlike(r"[/\\.]$|://\S*$") | F.coalesce("after", F.lit("")).rlike(r"^[/\\]")).cast("double"),
        "named": before.rlike(rf"{NAMES}\W{{0,6}}$|{ASSIGNED}$").cast("double"),
        "assigned": before.rlike(r"[=:]\s*[\"']?$").cast("double"),
    }).drop("_of", "_known")


_assembler = {"inputCols": FEATURES, "outputCol": "_features", "handleInvalid": "keep"}


def train(labelled: DataFrame, words: DataFrame, trees: int = 30, depth: int = 8,
          seed: int = 7) -> RandomForestClassificationModel | None:
    """Fits the forest on findings with a boolean `is_secret`; None if there are none of either kind."""
    rows = with_features(labelled.where("candidate is not null and is_secret is not null"), words).select(
        *FEATURES, F.col("is_secret").cast("double").alias("label"))
    kinds = rows.agg(F.min("label"), F.max("label")).first()
    if kinds[0] == kinds[1]:
        return None
    forest = RandomForestClassifier(featuresCol="_features", numTrees=trees, maxDepth=depth, seed=seed)
    return forest.fit(VectorAssembler(**_assembler).transform(rows))


def judge(findings: DataFrame, words: DataFrame, model: RandomForestClassificationModel | None,
          threshold: float = 0.5) -> DataFrame:
    """Adds `probability` of being a secret, and `is_secret`, to findings, in place of columns so named.

    Without a model nothing is ruled out: probability is null, is_secret true.
    """
    if model is None:
        return findings.withColumns({"probability": F.lit(None).cast("double"), "is_secret": F.lit(True)})
    # Other columns wait in a struct, as they may be named like a feature.
    whole = F.struct(*(F.col(f"`{c}`") for c in findings.columns)).alias("_finding")
    rows = VectorAssembler(**_assembler).transform(with_features(findings.select(whole, "candidate", "before", "after"), words))
    chance = vector_to_array("probability")[1]
    return model.transform(rows).select(
        *(F.col(f"_finding.`{c}`").alias(c) for c in findings.columns if c not in ("probability", "is_secret")),
        chance.alias("probability"), (chance >= threshold).alias("is_secret"))
