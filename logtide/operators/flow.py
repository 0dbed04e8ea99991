"""How visitors move from page to page."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logtide.operators.sessions import join_spans


def page_moves(landed: DataFrame, gap_seconds: int = 1800) -> DataFrame:
    """from_page, to_page, moves, hosts over all visits; a null page stands for outside of the site.

    A page is a URL without query and fragment. Visits are those of ``sessions.sessionize``, with views in
    order of time, then page. Views are put in order within pieces of a client's traffic that
    are no longer than the gap; the pieces then are joined by their first and last view alone, so a client
    with much of the traffic is spread over tasks.
    """
    page = F.substring_index(F.substring_index("req_url", "?", 1), "#", 1)
    piece = F.floor(F.unix_micros("datetime") / (gap_seconds * 1_000_000)).alias("piece")
    views = landed.where("host is not null and req_url is not null").select("host", piece, F.struct("datetime", page.alias("page")).alias("view"))
    following = F.lead("view.page").over(Window.partitionBy("host", "piece").orderBy("view"))
    inside = views.select("host", F.col("view.page").alias("from_page"), following.alias("to_page")).where("to_page is not null")

    pieces = views.groupBy("host", "piece").agg(F.min("view").alias("opening"), F.max("view").alias("closing"))
    visits = join_spans(pieces.select("*", F.col("opening.datetime").alias("first"), F.col("closing.datetime").alias("last")), gap_seconds)
    in_order = Window.partitionBy("host").orderBy("piece")
    onward = F.lead(F.struct("session_start", "opening")).over(in_order)
    between = visits.withColumn("onward", onward).select("host", F.explode(F.array(
        F.struct(F.col("closing.page").alias("from_page"),
                 F.when(F.col("onward.session_start") == F.col("session_start"), F.col("onward.opening.page")).alias("to_page")),
        F.when(F.col("session_start") == F.col("first"), F.struct(
            F.lit(None).cast("string").alias("from_page"), F.col("opening.page").alias("to_page"))))).alias("move"))
    moves = inside.unionByName(between.where("move is not null").select("host", "move.*"))
    return (moves.groupBy("from_page", "to_page", "host").agg(F.count("*").alias("moves"))
            .groupBy("from_page", "to_page").agg(F.sum("moves").alias("moves"), F.count("*").alias("hosts")))
