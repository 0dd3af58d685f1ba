"""Redirect resolution and identity resolution for pages whose URLs or IDs have changed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crawlprep.functions.text import is_blank
from crawlprep.operators.columns import fetch_time, status_code
from crawlprep.operators.graphs import connected_components, follow_chains
from crawlprep.operators.joins import lookup_join
from crawlprep.reports.history import union_valid_rows
from crawlprep.storage.workspace import Workspace, leaves_only_its_result

REDIRECT_STATUSES = (301, 302, 303, 307, 308)


@leaves_only_its_result
def resolve_redirects(fetches: DataFrame, *, workspace: Workspace) -> DataFrame:
    """Resolve each redirecting URL to a ``fetched`` or ``unfetched`` final URL, or a ``loop``.

    Only the latest response for each URL is used. Redirect chains are followed with no hop limit.
    """
    response = F.struct(
        fetch_time(fetches).alias("at"),
        status_code(fetches).alias("status"),
        "redirect_to",
    )
    latest_responses = workspace.save(
        fetches.filter(~is_blank("url"))
        .groupBy("url")
        .agg(F.max(response).alias("latest"))
        .select("url", "latest.status", "latest.redirect_to")
    )
    redirects = latest_responses.filter(
        F.col("status").isin(*REDIRECT_STATUSES) & ~is_blank("redirect_to")
    )
    chains = follow_chains(
        redirects.select(
            F.col("url").alias("node"), F.col("redirect_to").alias("target")
        ),
        workspace,
    )
    targets = latest_responses.select(
        F.col("url").alias("target"), "status", F.lit(True).alias("fetched")
    )
    outcome = (
        F.when(F.col("target").isNull(), "loop")
        .when(F.col("fetched"), "fetched")
        .otherwise("unfetched")
    )
    return lookup_join(chains, targets, "target").select(
        F.col("node").alias("url"),
        outcome.alias("outcome"),
        F.col("target").alias("final_url"),
        F.col("hops").cast("int").alias("hops"),
        F.col("status").alias("final_status"),
    )


@leaves_only_its_result
def identity_groups(*crawls: DataFrame, workspace: Workspace) -> DataFrame:
    """Group the document IDs of valid rows into connected components linked by shared URLs.

    Each URL's IDs are linked to its minimum ID rather than pairwise, so the edge count is bounded
    by the row count. Each URL is counted only under that ID, so a group's URL count is a plain sum.
    """
    id_url_pairs = workspace.save(union_valid_rows(crawls, "doc_id", "url").distinct())
    urls = workspace.save(
        id_url_pairs.groupBy("url").agg(
            F.min("doc_id").alias("first_id"), F.count("*").alias("ids")
        )
    )
    shared_urls = urls.filter(F.col("ids") > 1).select("url", "first_id")
    edges = lookup_join(id_url_pairs, shared_urls, "url", "inner").select(
        "doc_id", "first_id"
    )
    components = connected_components(edges, workspace).toDF("doc_id", "group_id")

    ids = (
        id_url_pairs.select("doc_id", F.lit(0).alias("urls"))
        .union(urls.select("first_id", F.lit(1)))
        .groupBy("doc_id")
        .agg(F.sum("urls").alias("urls"))
    )
    ids = workspace.save(ids.join(components, "doc_id", "left"))
    linked_ids = ids.filter(F.col("group_id").isNotNull())
    group_sizes = linked_ids.groupBy("group_id").agg(
        F.count("*").alias("id_count"), F.sum("urls").alias("url_count")
    )
    grouped_ids = lookup_join(linked_ids, group_sizes, "group_id").select(
        "doc_id", "group_id", "id_count", "url_count"
    )
    singletons = ids.filter(F.col("group_id").isNull()).select(
        "doc_id", F.col("doc_id").alias("group_id"), F.lit(1), "urls"
    )
    return grouped_ids.union(singletons)
