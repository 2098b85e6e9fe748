"""Which web pages to leave out of a corpus, judged by their address alone.

Rules for single hosts and paths come first.  Addresses that no rule covers are
judged by a logistic regression on hashed character n-grams of host and path,
fitted to a short list of labelled addresses.  Everything is a column expression
on the address, so judging pages needs no shuffle and reads no page.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Characters of an n-gram, and the number of weights that n-grams are hashed to.
GRAM, WEIGHTS = 3, 4096

#: (verdict, host and path) of the rules; a rule also covers subdomains and longer paths.
RULES = (("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/"), ("allow", "org/fr/"))

#: Addresses with the verdict each should get.  All of them are made up.
LABELLED_URLS = """\
block https://casino-jackpot.example.com/free-spins/bonus
block https://www.online-casino.example.org/en/412
block http://m.poker-bonus.example.net/casino/register
block https://blog.betting-tips.example.com/de/88?page=2
block https://free-slots.example.org/jackpot.html
block http://www.bet-and-win.example.com/odds/today
block https://m.royal-casino.example.com/fr/93/
block http://cheap-pills.example.org/buy-viagra-online
block https://www.pills-discount.example.com/es/205.html
block http://m.buy-cialis.example.net/order-now?aff=7
block https://blog.cheap-pharmacy.example.com/en/771
block https://adult-videos.example.com/xxx/watch
block http://www.xxx-cams.example.net/en/56/
block https://m.hot-singles.example.org/adult/dating
block https://blog.free-porn.example.com/de/12
block http://sex-chat.example.com/fr/349#top
block https://www.spam-links.example.com/seo/backlinks
block http://link-farm.example.org/en/1042
block https://m.link-farm.example.com/es/55.html
block https://blog.cheap-backlinks.example.net/buy-links
block http://www.seo-spam.example.com/de/618?page=2
block https://spam-articles.example.org/fr/9/
block http://www.payday-loans.example.com/apply-now
block https://m.fast-cash-loan.example.org/en/27
block https://blog.quick-loans.example.com/es/431
block https://crack-keygen.example.net/free-download/serial
block http://www.warez-crack.example.com/en/903.html
block https://m.torrent-movies.example.org/free-download
block http://win-free-phone.example.com/claim-prize
block https://www.prize-winner.example.net/fr/76
block http://blog.lottery-winner.example.com/de/240/
block https://ads.example.com/click?id=4
block http://www.ad-tracker.example.net/en/158
block https://m.click-ads.example.com/es/667#top
block https://track.example.org/ads/pixel
block https://www.replica-watches.example.com/cheap-rolex
block http://blog.free-bitcoin.example.net/en/314
block https://m.crypto-doubler.example.com/fr/500
allow https://www.example.com/
allow https://news.example.com/2023/05/city-council-votes
allow https://www.daily-news.example.org/en/482
allow http://m.local-paper.example.net/sport/match-report
allow https://blog.encyclopedia.example.org/de/71?page=2
allow https://encyclopedia.example.com/wiki/history.html
allow https://www.docs.example.com/guide/getting-started
allow https://m.docs.example.org/fr/83/
allow https://university.example.org/research/physics
allow http://www.school.example.net/es/215.html
allow https://m.library.example.org/catalogue?book=7
allow https://blog.bakery.example.com/en/761
allow https://recipes.example.com/soup/tomato
allow http://www.kitchen.example.net/en/46/
allow https://m.museum.example.org/exhibitions/summer
allow https://blog.gallery.example.com/de/22
allow http://health.example.com/fr/359#top
allow https://www.hospital.example.com/visiting-hours
allow http://weather.example.org/en/1032
allow https://m.weather.example.com/es/65.html
allow https://blog.travel.example.net/cities/lisbon
allow http://www.garden.example.com/de/628?page=2
allow https://plants.example.org/fr/8/
allow http://www.law-society.example.com/acts
allow https://m.science.example.org/en/37
allow https://blog.science.example.com/es/421
allow https://music.example.net/concerts/spring
allow http://www.bookshop.example.com/en/913.html
allow https://m.theatre.example.org/programme
allow http://forum.example.com/threads
allow https://www.government.example.net/fr/86
allow http://blog.parish.example.com/de/250/
allow https://maps.example.com/route?id=4
allow http://www.railway.example.net/en/148
allow https://m.football.example.com/es/657#top
allow https://jobs.example.org/offers/engineer
allow https://www.watchmaker.example.com/repairs
allow http://blog.mathematics.example.net/en/324"""


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path of an address; both empty if it is null or has no ``://``."""
    part = lambda number: F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", number), F.lit(""))
    return F.translate(part(1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), part(2)


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """(rule, verdict) of the longest rule that covers a host and path, else null."""

    def covers(rule: str) -> Column:
        domain, slash, start = rule.partition("/")
        return ((host == domain) | host.endswith(f".{domain}")) & path.startswith(slash + start)

    longest_first = sorted(rules, key=lambda rule: -len(rule[1]))
    fitting = [F.when(covers(rule), F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))) for verdict, rule in longest_first]
    return F.coalesce(*fitting, F.lit(None).cast("struct<rule: string, verdict: string>"))


def gram_slots(host: Column, path: Column) -> Column:
    """The weight that each n-gram of host and path belongs to; line breaks mark where they begin and end."""
    letters = F.split(F.concat(F.lit("\n"), host, F.lit("\n"), path, F.lit("\n" * (GRAM - 2))), "")
    ahead = lambda first: F.slice(letters, F.lit(first + 1), F.size(letters))
    grams = F.transform(F.arrays_zip(*(ahead(i).alias(f"c{i}") for i in range(GRAM))), lambda g: F.concat_ws("", *(g[f"c{i}"] for i in range(GRAM))))
    return F.transform(grams, lambda gram: F.pmod(F.xxhash64(gram), F.lit(WEIGHTS)).cast("int"))


def block_chance(slots: Column, weights: Sequence[float]) -> Column:
    """Chance (0 to 1) that an address should be blocked, from its n-grams and the fitted weights."""
    # One constant keeps the plan short; an array of thousands of literals wouldn't.
    table = F.split(F.lit(" ".join(map(repr, weights))), " ").cast("array<double>")
    total = F.aggregate(slots, F.lit(0.0), lambda total, slot: total + table[slot])
    return 1 / (1 + F.exp(-total / F.sqrt(F.size(slots))))


def fitted_weights(spark: SparkSession, labelled: str = LABELLED_URLS, steps: int = 10, rate: float = 4.0) -> list[float]:
    """Weights of the logistic regression, by gradient descent over lines of ``verdict address``.

    The lines are a short hand-written list, so each step is one small job.  Steps
    are shorter for n-grams that many addresses share, such as those of ``http``.
    An n-gram that no labelled address holds keeps the weight 0.
    """
    line = F.split("line", " ", 2)
    host, path = host_and_path(line[1])
    examples = spark.range(0, 1, 1, 1).select(F.explode(F.split(F.lit(labelled), "\n")).alias("line")).select((line[0] == "block").cast("double").alias("label"), gram_slots(host, path).alias("slots"))
    weights = [0.0] * WEIGHTS
    for _ in range(steps):
        error = (F.col("label") - block_chance(F.col("slots"), weights)) / F.sqrt(F.size("slots"))
        for slot, change in examples.select(error.alias("error"), F.explode("slots").alias("slot")).groupBy("slot").agg(F.sum("error") / F.sqrt(F.count("*"))).collect():
            weights[slot] += rate * change
    return weights


def judge_urls(pages: DataFrame, weights: Sequence[float], rules: Sequence[tuple[str, str]] = RULES, sure: float = 0.6) -> DataFrame:
    """One row per page: page_id, host, path, rule, verdict (allow or block) and block_chance.

    A rule such as ``example.net/en/`` covers the host, its subdomains and all
    paths that start alike; the longest one decides, whatever the regression
    says.  The regression blocks from a chance of ``sure`` on, as most addresses
    are harmless and many hold nothing it has seen.  Null addresses and those without ``://`` have an empty host and path,
    which the regression judges too.  Rows with equal or null page_id are kept.
    """
    host, path = host_and_path(F.col("url"))
    parts = pages.select("page_id", host.alias("host"), path.alias("path"))
    judged = parts.select("*", matching_rule(F.col("host"), F.col("path"), rules).alias("match"), block_chance(gram_slots(F.col("host"), F.col("path")), weights).alias("block_chance"))
    learned = F.when(F.col("block_chance") >= sure, "block").otherwise("allow")
    return judged.select("page_id", "host", "path", F.col("match.rule").alias("rule"), F.coalesce("match.verdict", learned).alias("verdict"), "block_chance")


def judge_urls_job(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Verdicts on the addresses of the pages table."""
    return judge_urls(spark.read.parquet(f"{corpus_dir}/pages.parquet"), fitted_weights(spark))
