"""A small labelled URL dataset for bootstrapping a filter when no labels are available yet.

The URLs are synthetic. Subdomains, domain suffixes, languages and path templates are identically
distributed in both classes, so the only signal for a classifier is the topic in the host or path.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from acquaint.llm.urls import ALLOW, BLOCK

# Keywords for site categories that are commonly excluded from training corpora.
BLOCKED_TOPICS = {
    "gambling": "casino poker bets betting slots jackpot roulette lottery",
    "adult": "adult porn xxx escort erotic camgirls",
    "drugs": "pills viagra cialis steroids",
    "advertising": "ads adserver tracker tracking popunder affiliate",
    "spam": "spam linkfarm backlinks payday",
    "piracy": "warez torrent keygen cracked",
    "fraud": "phishing malware scam",
}
ALLOWED_TOPICS = (
    "news science library garden recipes travel history music school health weather sports docs "
    "university museum forum wiki journal photos books energy family market software theatre "
    "roads downloads letters skills cheap free best daily online cooking hiking learning training "
    "housing writer teacher paper river education nation support reports local social"
).split()

SUBDOMAINS = ("", "www.", "m.", "blog.", "shop.")
DOMAIN_SUFFIXES = (
    "example.com",
    "example.net",
    "example.org",
    "com",
    "net",
    "org",
    "de",
    "fr",
    "info",
)
LANGUAGE_PREFIXES = ("", "/en", "/de", "/fr", "/es")
PATH_SUFFIXES = ("", "/", ".html")


def generate_example_urls(
    spark: SparkSession, size: int = 6_000, seed: int = 0
) -> DataFrame:
    """Generate ``size`` rows of ``(url, verdict)``; use a different ``seed`` for a holdout set.

    URLs are split evenly between a blocked topic, an allowed topic, and no topic (also allowed).
    """

    def random_int(salt: str, upper_bound: int) -> Column:
        return F.pmod(
            F.xxhash64("id", F.lit(salt), F.lit(seed)), F.lit(upper_bound)
        ).cast("int")

    def random_choice(salt: str, options: Sequence[str | Column]) -> Column:
        return F.get(F.array(*map(F.lit, options)), random_int(salt, len(options)))

    def random_word(salt: str) -> Column:
        digest = F.md5(random_int(salt, 1 << 30).cast("string"))
        letters = F.translate(digest, "0123456789", "iounhlrstm")
        return F.substring(letters, 1, 4 + random_int(f"{salt} length", 5))

    blocked_topic = random_choice("blocked", " ".join(BLOCKED_TOPICS.values()).split())
    topic = random_choice(
        "class",
        [blocked_topic, random_choice("allowed", ALLOWED_TOPICS), random_word("topic")],
    )
    filler = random_choice(
        "filler",
        [random_word("filler name"), random_choice("filler word", ALLOWED_TOPICS)],
    )
    page = F.concat(
        random_int("page", 5_000).cast("string"),
        random_choice("page end", PATH_SUFFIXES),
    )
    # Format arguments, in order: subdomain, topic, filler, domain suffix, language and page.
    templates = [
        *(
            f"https://%1$s{name}.%4$s%5$s/%6$s"
            for name in ("%2$s", "%2$s-%3$s", "%3$s-%2$s")
        ),
        "https://%1$s%3$s.%4$s%5$s/%2$s/%6$s",
    ]
    site_parts = (
        random_choice("subdomain", SUBDOMAINS),
        topic,
        filler,
        random_choice("ending", DOMAIN_SUFFIXES),
    )
    url = F.printf(
        random_choice("shape", templates),
        *site_parts,
        random_choice("language", LANGUAGE_PREFIXES),
        page,
    )
    verdict = random_choice("class", [BLOCK, ALLOW, ALLOW])
    return spark.range(0, size, 1, 1).select(url.alias("url"), verdict.alias("verdict"))
