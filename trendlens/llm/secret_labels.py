"""Labels for the secret scan's training, where no people have labelled findings.

The labels are made by patterns. Candidates in the format of a known issuer,
and values with letters and digits that are assigned to a name such as
password or token, count as secrets. Numbers, names made of words, shouted
words, file names, checksums that are called so and placeholders count as
false findings. All others are unclear and train nothing. A labelled finding
is added once more without its surroundings, so that the forest also learns
from the candidate itself, unless only the surroundings tell what it is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendlens.llm import secret_scan

TRAINING_FINDINGS = 20_000
ISSUED = "^(" + "|".join([
    "(AKIA|ASIA)[A-Z0-9]{16}$",  # AWS
    "gh[pousr]_[A-Za-z0-9]{36}", "github_pat_[A-Za-z0-9_]{22}", "glpat-[A-Za-z0-9_-]{20}",  # GitHub, GitLab
    "xox[abeoprs]-[A-Za-z0-9-]{10}", "xapp-[0-9]-[A-Za-z0-9-]{10}",  # Slack
    "[rs]k_(live|test)_[A-Za-z0-9]{16}", "sq0(atp|csp)-[A-Za-z0-9_-]{22}", "shp(at|ca|pa|ss)_[a-fA-F0-9]{32}",  # payments, shops
    "AIza[A-Za-z0-9_-]{35}", r"ya29\.[A-Za-z0-9_-]{20}", "GOCSPX-[A-Za-z0-9_-]{28}",  # Google
    "sk-(?=[A-Za-z_-]*[0-9])[A-Za-z0-9_-]{20}", "hf_[A-Za-z0-9]{30}",  # model providers
    "npm_[A-Za-z0-9]{36}", "pypi-[A-Za-z0-9_-]{50}", "do[opr]_v1_[a-f0-9]{64}", "dapi[a-f0-9]{32}",  # packages, clouds
    r"SG\.[A-Za-z0-9_-]{16}", "key-[a-f0-9]{32}$", "SK[a-f0-9]{32}$",  # mail, telephony
    r"eyJ[A-Za-z0-9_-]{10,}(\.|$)",  # JSON web tokens
]) + ")"
PLACEHOLDER = r"(?i)^(\$?\{|<|%\(|\$\(|\*{4}|x{4}|your[_-]|change_?me|(os\.|process\.)?(get)?env\b)"
# Numbers and dates; words joined by capitals, dashes, underscores or slashes; constants' names.
PLAIN = r"^([0-9][0-9_/+-]*|[A-Za-z]?[a-z]{2,}+(([A-Z]|[_/+-]+[A-Za-z]?)[a-z]{2,}+)*+|[A-Z]{2,}+([_-]+[A-Z]{2,}+)++)$"
CHECKSUM = r"(?i)(sha-?[0-9]+|md5|checksum|digest|commit|integrity)\W{0,4}$"
FILE_END = r"(?i)^\.(html?|php|aspx?|pdf|png|jpe?g|gif|svg|webp|css|js|json|xml|txt|zip|gz|mp[34])\b"


def label(findings: DataFrame) -> DataFrame:
    """Adds `is_secret`, null where unclear, and `by_form`, which is `is_secret` as told by the candidate alone."""
    c, before, after = F.col("candidate"), F.col("before"), F.col("after")
    assigned = before.rlike(secret_scan.ASSIGNED + "$")
    shouted = c.rlike("^[A-Z]+$") & (before.rlike(r"\p{Lu}{2,}\P{L}+$") | after.rlike(r"^\P{L}+\p{Lu}{2,}"))
    issued, placeholder = F.when(c.rlike(ISSUED), True), F.when(c.rlike(PLACEHOLDER), False)
    named = F.when(assigned, F.when(c.rlike("[A-Za-z]") & c.rlike("[0-9]"), F.lit(True)))
    plain = F.when(c.rlike(PLAIN), False)
    false_here = F.when(shouted | before.rlike(CHECKSUM) | after.rlike(FILE_END), False)
    return findings.withColumns({
        "is_secret": F.coalesce(issued, placeholder, named, F.when(~assigned, F.coalesce(plain, false_here))),
        "by_form": F.coalesce(issued, placeholder, plain)})


def labelled_findings(findings: DataFrame) -> DataFrame:
    """At most TRAINING_FINDINGS findings, chosen by hash, with `is_secret`; most with and without context.

    Secrets and false findings are chosen apart, so that rare secrets are among them however many numbers there are.
    """
    labelled = label(findings)
    secrets, others = (labelled.where(kind).orderBy(F.xxhash64("candidate", "doc_id", "nth")).limit(TRAINING_FINDINGS // 2)
                       for kind in ("is_secret", "not is_secret"))
    chosen = secrets.unionByName(others)
    alone = chosen.where("is_secret = coalesce(by_form, true)").withColumns({"before": F.lit(""), "after": F.lit("")})
    return chosen.unionByName(alone).drop("by_form")
