"""Judge URLs by rules first, else by a model of their characters.

The model is a logistic regression on hashed character n-grams of host and path.
It is trained from the small labelled table below; scoring happens inside the scan,
without a shuffle.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

FEATURES = 4096
WANTED_WEIGHT = 2.0  # a wanted page that is lost costs more than an unwanted one that stays
GRAM_LENGTHS = (2, 3, 4, 5)


class UrlRule(NamedTuple):
    """Applies to a host, all its subdomains, and paths that start with ``path``."""

    host: str
    path: str
    verdict: str


RULES = (
    UrlRule("com", "/", "allow"),
    UrlRule("example.com", "/en/", "block"),
    UrlRule("www.example.com", "/en/", "allow"),
    UrlRule("net", "/es/", "block"),
    UrlRule("net", "/fr/", "block"),
)

# Made-up addresses of the kinds of site that a text corpus wants, and does not.
WANTED_URLS = (
    "",  # a missing address says nothing against a page
    "https://www.city-library.example.org/catalogue/novels",
    "https://news.morning-post.example.com/en/2023/10",
    "http://blog.garden-notes.example.net/2021/05/roses.html",
    "https://docs.open-tools.example.org/guide/install",
    "https://museum.example.org/de/119",
    "https://en.encyclopedia.example.org/wiki/River",
    "https://www.university.example.org/fr/recherche/chimie",
    "https://recipes.home-kitchen.example.com/soup?id=7",
    "https://forum.cyclists.example.net/thread/901",
    "https://www.weather-service.example.org/es/madrid",
    "http://m.local-paper.example.com/en/742/",
    "https://journal.medicine.example.org/article/18",
    "http://school.example.net/en/33",
    "https://shop.tea-house.example.com/green-tea",
    "https://www.court-records.example.org/en/5510",
    "https://blog.astronomy.example.net/fr/81#top",
    "http://norway-diary.example.net/en/day-4",
    "https://www.theatre.example.org/de/12.html",
    "https://data.statistics.example.org/table/33",
    "https://help.software.example.com/en/faq.html",
    "http://www.thornton.example.org/en/512",
    "https://m.theodor.example.net/de/88/",
    "https://blog.whitehead.example.org/en/7?page=2",
    "http://heather.example.net/en/340#top",
    "https://www.anderson.example.net/en/65.html",
    "https://blog.ratherton.example.com/es/19",
    "http://m.bothwell.example.org/en/204/",
    "https://southern-history.example.net/en/9",
    "https://www.mathematics.example.net/en/401",
    "http://blog.leather-craft.example.org/en/77",
    "https://other-stories.example.org/fr/603?page=2",
    "https://m.station.example.net/en/58",
    "http://www.nation-review.example.net/en/930/",
    "https://north-gathering.example.org/de/271",
    "https://blog.brother-and-sister.example.net/en/15",
    "http://weathering.example.org/es/444.html",
    "https://www.the-thing.example.net/en/820#top",
    "https://m.together.example.org/fr/36",
    "http://blog.father-time.example.net/de/5",
    "https://this-and-that.example.org/en/118",
    "https://www.riverside-clinic.example/appointments",
    "https://bakery-on-main.example/opening-hours",
    "https://www.parliament.example/debates/2022/march",
    "https://physics.university.example/lectures/optics.pdf",
    "https://www.railway-times.example/stations/central",
    "https://wiki.linux-users.example/index.php?title=Kernel",
    "https://maps.hiking-club.example/routes/lake-loop",
    "https://www.insurance-advice.example/home/flood-cover",
    "https://radio.public-broadcast.example/programmes/jazz",
    "https://jobs.engineering-firm.example/vacancies/surveyor",
    "https://www.botanical-garden.example/plants/fern",
    "https://support.printer-maker.example/drivers/laser-200",
    "https://www.primary-school.example/term-dates",
    "https://archive.daily-gazette.example/1998/07/14/front-page",
    "https://www.chess-federation.example/ratings",
    "https://poems.example/collections/winter-evenings",
    "https://www.fire-brigade.example/safety/smoke-alarms",
    "https://www.bank-of-lakes.example/branches",
    "https://dictionary.example/define/umbrella",
    "https://www.village-hall.example/events?month=6",
    "https://code.small-projects.example/parser/issues/41",
    "https://www.furniture-workshop.example/oak-tables",
    "https://www.veterinary-surgeon.example/advice/puppies",
    "https://film-reviews.example/classics/1954",
    "https://www.tax-office.example/forms/income",
    "https://podcast.economics.example/episodes/inflation",
    "https://www.bus-company.example/timetable/42",
    "https://language-course.example/lessons/verbs",
    "https://www.orchestra.example/season/programme",
    "https://birdwatching.example/species/kingfisher",
)
UNWANTED_URLS = (
    "https://www.best-casino.example.com/en/bonus",
    "http://casino-online.example.net/en/slots/7",
    "https://free-casino-spins.example.org/en/31",
    "https://win-big-money.example.com/jackpot",
    "https://www.live-bets.example.net/odds/free",
    "http://free-bets-today.example.org/en/12",
    "https://poker-room.example.com/join?ref=x",
    "https://m.sport-betting.example.net/de/free-bet",
    "https://adult-videos.example.org/watch/99",
    "http://www.adult-chat.example.net/en/41",
    "https://m.xxx-adult.example.org/en/3",
    "https://hot-xxx-cams.example.net/live",
    "https://link-farm.example.org/en/buy-links",
    "http://spam-links.example.net/seo/cheap",
    "https://blog.seo-spam.example.org/farm/2",
    "https://www.cheap-pills-now.example.net/en/8",
    "https://buy-cheap-pills-online.example.com/",
    "https://quick-loans-cash.example.org/fr/apply",
    "http://free-money-cash.example.net/win?ref=x",
    "https://replica-watches-cheap.example.org/es/sale",
    "https://ads-network.example.net/en/click/5",
    "http://click-track.example.org/en/ads?ref=x",
    "https://mega-jackpot-slots.example/spin-now",
    "https://www.roulette-bonus.example/register?ref=77",
    "https://vip-casino-club.example/free-chips",
    "https://betting-tips-winner.example/today",
    "https://sure-bets-daily.example/odds",
    "https://nude-webcams.example/rooms/12",
    "https://www.sex-dating-tonight.example/join",
    "https://xxx-porn-tube.example/videos/881",
    "https://hot-adult-dating.example/profiles",
    "https://cheap-viagra-pills.example/order-now",
    "https://diet-pills-miracle.example/buy",
    "https://payday-loans-fast.example/apply-now",
    "https://instant-cash-loans.example/no-credit-check",
    "https://get-rich-quick.example/free-money",
    "https://crypto-giveaway-win.example/claim",
    "https://replica-handbags-cheap.example/sale",
    "https://free-download-crack-keygen.example/serial",
    "https://buy-backlinks-seo.example/packages",
    "https://cheap-seo-links.example/order",
    "https://popup-ads-click.example/track?ref=3",
    "https://claim-your-prize.example/winner",
    "https://buy-followers-cheap.example/likes",
    "https://online-casino-slots.example/bonus",
    "https://casino-jackpot-win.example/play",
    "https://poker-bonus-free.example/chips",
    "https://slots-free-spins.example/casino",
    "https://live-betting-odds.example/bonus",
    "https://sports-bets-bonus.example/free-bet",
    "https://adult-sex-videos.example/xxx",
    "https://porn-videos-free.example/watch",
    "https://live-sex-cams.example/adult",
    "https://xxx-dating-adult.example/chat",
    "https://viagra-online-cheap.example/buy",
    "https://buy-pills-cheap.example/viagra",
    "https://weight-loss-pills.example/order-now",
    "https://fast-cash-loans.example/apply",
    "https://bad-credit-loans.example/apply-now",
    "https://make-money-fast.example/join",
    "https://win-free-prize.example/claim",
    "https://free-crypto-money.example/giveaway",
    "https://cheap-replica-watches.example/buy",
    "https://free-crack-download.example/keygen",
    "https://seo-backlinks-cheap.example/buy-links",
    "https://click-ads-track.example/popup",
)


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/ ? #``, A to Z in lower case; null gives ''."""
    found = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(found, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; null or no ``://`` gives ''."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def grams(host: Column, path: Column) -> Column:
    """Character n-grams of host and path, told apart by their first letter."""
    def cut(text: Column, tag: str, n: int) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.length(text) - n + 1, F.lit(1)))
        return F.transform(starts, lambda i: F.concat(F.lit(tag), F.substring(text, i, F.lit(n))))

    framed = F.concat(F.lit("^"), host, F.lit("$"))
    return F.concat(*(cut(text, tag, n) for n in GRAM_LENGTHS
                      for text, tag in ((framed, "h"), (path, "p"))))


def train_model(spark: SparkSession, wanted=WANTED_URLS, unwanted=UNWANTED_URLS) -> PipelineModel:
    """Logistic regression on the hashed ``grams``; label 1 is unwanted."""
    url = F.col("url")
    table = spark.range(1).select(F.explode(F.array(
        *(F.struct(F.lit(u).alias("url"), F.lit(label).alias("label"))
          for urls, label in ((wanted, 0.0), (unwanted, 1.0)) for u in urls))).alias("x"))
    weight = F.when(F.col("label") == 0, WANTED_WEIGHT).otherwise(1.0)
    rows = table.select("x.*").select("label", weight.alias("weight"), grams(host_of(url), path_of(url)).alias("grams"))
    hashing = HashingTF(numFeatures=FEATURES, binary=True, inputCol="grams", outputCol="features")
    fitted = LogisticRegression(regParam=0.001, standardization=False, weightCol="weight").fit(
        hashing.transform(rows).coalesce(1))
    return PipelineModel([hashing, fitted])


def matching_rule(host: Column, path: Column, rules: tuple[UrlRule, ...], value) -> Column:
    """``value(rule)`` of the longest rule that fits, else null."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: len(r.host + r.path)):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        found = F.when(fits, F.lit(value(rule))).otherwise(found)
    return found


def judge_urls(pages: DataFrame, rules: tuple[UrlRule, ...] = RULES) -> DataFrame:
    """Allow or block every page by its URL.

    Returns page_id, host, path, rule (host and path of the longest rule that
    fits, else null), verdict (the rule's, else the model's) and score (the
    model's probability that the page is unwanted).

    A null URL, or one without ``://``, has an empty host and path, fits no rule
    and is left to the model, which then knows nothing but its intercept and the
    empty frame.  Repeated rows give repeated results, an empty table an empty
    one, and columns other than page_id and url are not read.
    """
    url, host, path = F.col("url"), F.col("host"), F.col("path")
    cut = pages.select("page_id", host_of(url).alias("host"), path_of(url).alias("path"))
    judged = train_model(pages.sparkSession).transform(cut.withColumn("grams", grams(host, path)))
    score = vector_to_array("probability")[1]
    return judged.select(
        "page_id", "host", "path",
        matching_rule(host, path, rules, lambda r: r.host + r.path).alias("rule"),
        F.coalesce(matching_rule(host, path, rules, lambda r: r.verdict),
                   F.when(score >= 0.5, "block").otherwise("allow")).alias("verdict"),
        score.alias("score"))
