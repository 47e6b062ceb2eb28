"""Discover census releases on the download pages of data portals."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from rollcall.functions.literals import literal, to_named_columns
from rollcall.operators.frames import repartition_small_scan
from rollcall.operators.joins import Lookup, lookup_join
from rollcall.session import checkpoint
from rollcall.sources import links
from rollcall.sources.dataset import Dataset

# A release link contains both keywords on one line, and a year from 2010 to 2029.
RELEASE_TOPIC_PATTERN = r"(?i)microdados[^\n]*censo|censo[^\n]*microdados"
RELEASE_YEAR_PATTERN = "20[12][0-9]"

# The conventional release URL on a portal, and how many past years to try as a fallback.
DEFAULT_URL_TEMPLATE = "{site}/dados_abertos/microdados_censo_{year}.zip"
FALLBACK_YEARS = 4


def find_candidates(
    pages: DataFrame, topic_pattern: str = RELEASE_TOPIC_PATTERN
) -> DataFrame:
    """Extract release links as ``pos``, ``url`` and ``year``, keeping the pages' other columns.

    The href and link text are searched as one string, so a year in the href takes precedence.
    Relative URLs are appended to the page's ``site`` without normalization.
    """
    url_expr = "IF(startswith(href, 'http'), href, concat(site, href))"
    year_expr = (
        f"int(regexp_substr(concat(href, text), {literal(RELEASE_YEAR_PATTERN)}))"
    )
    return (
        links.extract_links(pages)
        .filter(f"concat(href, text) RLIKE {literal(topic_pattern)}")
        .select("*", *to_named_columns(url=url_expr, year=year_expr))
        .filter("year IS NOT NULL")
        .drop("href", "text")
    )


def select_best_candidates(candidates: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return each group's candidate count and the first link for its latest year."""
    candidate_aggs = to_named_columns(
        candidates="count(*)", best="max(struct(year, -pos, url))"
    )
    return (
        candidates.groupBy(*by)
        .agg(*candidate_aggs)
        .select(*by, "candidates", "best.url", "best.year")
    )


def get_latest_pages(pages: DataFrame) -> DataFrame:
    latest_pages = pages.groupBy("site").agg(
        *to_named_columns(newest="max(struct(fetched_at, page_id))")
    )
    return latest_pages.select("site", "newest.*")


def list_release_urls(
    pages: DataFrame, fallback_url_template: str = DEFAULT_URL_TEMPLATE
) -> DataFrame:
    """List each site's candidate URLs as ``site``, ``url``, ``year`` and ``found_by``.

    Uses the best link on the site's latest page or, if there is none, ``fallback_url_template``
    with ``{site}`` and each recent ``{year}`` substituted. Only the latest pages are parsed.
    """
    latest_page_lookup = Lookup(get_latest_pages(pages), ["page_id"])
    latest_pages = latest_page_lookup.pick(
        pages.select("page_id", "site", "html")
    ).drop("page_id")
    best_links = select_best_candidates(find_candidates(latest_pages), ["site"])
    urls_expr = f"""IF(url IS NOT NULL,
        array(named_struct('url', url, 'year', year, 'found_by', 'link')),
        transform(
            sequence(year(fetched_at) - {FALLBACK_YEARS}, year(fetched_at)),
            recent -> named_struct(
                'url', replace(replace({literal(fallback_url_template)}, '{{year}}', recent), '{{site}}', site),
                'year', recent,
                'found_by', 'fallback')))"""
    return latest_page_lookup.table.join(best_links, "site", "left").selectExpr(
        "site", f"inline({urls_expr})"
    )


def choose_releases(
    pages: DataFrame,
    archives: DataFrame,
    fallback_url_template: str = DEFAULT_URL_TEMPLATE,
) -> DataFrame:
    """Return one row per site with its latest release, discovery method and latest download.

    A linked release qualifies even if it was never downloaded; a fallback URL requires a download.
    If neither exists, all columns except ``site`` are null.
    """
    latest_download_aggs = to_named_columns(
        archive_id="max(struct(fetched_at, archive_id)).archive_id"
    )
    downloads = archives.groupBy("url").agg(*latest_download_aggs)
    release_expr = """max(struct(year, url, found_by, archive_id))
                 FILTER (WHERE found_by = 'link' OR archive_id IS NOT NULL)"""
    return (
        list_release_urls(pages, fallback_url_template)
        .join(downloads, "url", "left")
        .groupBy("site")
        .agg(*to_named_columns(release=release_expr))
        .select(
            "site",
            "release.url",
            "release.year",
            "release.found_by",
            "release.archive_id",
        )
    )


def _read_pages(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    pages = Dataset(spark, data_dir).read("index_pages")
    return repartition_small_scan(pages.select("page_id", *columns, "html"), "page_id")


def extract_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract all links and their visible text from the crawled pages."""
    return links.extract_links(_read_pages(spark, data_dir))


def release_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the census release links with their year and absolute URL."""
    return find_candidates(_read_pages(spark, data_dir, "site")).drop("site")


def latest_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest release on each crawled page; pages without one have zero candidates."""
    pages = Dataset(spark, data_dir).read("index_pages").select("page_id", "site")
    best_links = select_best_candidates(
        release_candidates(spark, data_dir), ["page_id"]
    )
    return pages.join(best_links, "page_id", "left").fillna({"candidates": 0})


def release_link_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each release link's first and last seen times, listing status and download count."""
    dataset = Dataset(spark, data_dir)
    candidates = find_candidates(_read_pages(spark, data_dir, "site", "fetched_at"))
    link_aggs = to_named_columns(
        year="max(year)",
        pages="count(DISTINCT page_id)",
        first_seen="min(fetched_at)",
        last="max(struct(fetched_at, page_id))",
    )
    link_stats = checkpoint(candidates.groupBy("site", "url").agg(*link_aggs))
    latest_pages = get_latest_pages(dataset.read("index_pages")).selectExpr(
        "site", "page_id AS newest_page_id"
    )
    download_counts = (
        dataset.read("release_zips").groupBy("url").agg(count("*").alias("downloads"))
    )
    return lookup_join(
        lookup_join(link_stats, latest_pages, ["site"]), download_counts, ["url"]
    ).selectExpr(
        "site",
        "url",
        "year",
        "pages",
        "first_seen",
        "last.fetched_at AS last_seen",
        "last.page_id = newest_page_id AS still_listed",
        "nvl(downloads, 0) AS downloads",
    )
