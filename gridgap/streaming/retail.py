"""Streaming queries over raw orders and order items."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gridgap.operators.skew import deduplicate_stream
from gridgap.retail import marts, staging
from gridgap.session import run_concurrently
from gridgap.streaming.sinks import TableSink

_ORDER_PARTITION = "pmod(xxhash64(order_id), 32)"


def keep_order_items(
    items: DataFrame,
    orders: DataFrame,
    products: DataFrame,
    supplies: DataFrame,
    sink: TableSink,
) -> StreamingQuery:
    """Join each item to its order and append the result once both have arrived. Products and supplies are static.

    A matching row can arrive arbitrarily late, so history can never be evicted. It is stored as Parquet in
    ``<table>_lines`` and ``<table>_orders``. Both are partitioned by a hash of the order id, and each micro-batch reads
    only the partitions that can contain matches. A stream-stream join would keep the history in the state store, which
    is far slower per row and cannot split the items of a very large order across tasks.
    """
    warehouse = sink.warehouse
    dimension_dfs = staging.stage_products(products), staging.stage_supplies(supplies)
    items_table = f"{sink.table}_lines"
    orders_table = f"{sink.table}_orders"
    order_dates = staging.stage_orders(orders).select("order_id", "order_date")
    streams = {items_table: staging.stage_order_items(items), orders_table: order_dates}
    for table, df in streams.items():
        warehouse.create(
            table,
            f"{df.schema.toDDL()}, batch_id bigint",
            partition_by=_ORDER_PARTITION,
        )

    def join_orders(items_df: DataFrame, orders_df: DataFrame) -> DataFrame:
        items_with_dates = items_df.join(orders_df.drop("batch_id"), "order_id")
        return marts.with_product_details(items_with_dates, *dimension_dfs).select(
            *marts.ORDER_ITEM_COLUMNS
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        def append_history(table: str) -> tuple[DataFrame, list[int]]:
            df = batch_df.where(F.col("side") == table).select(*streams[table].columns)
            rebalanced = (
                df.withColumn("place", F.expr(_ORDER_PARTITION))
                .hint("rebalance", "place")
                .drop("place")
            )
            appended = warehouse.append(
                table,
                rebalanced.withColumn("batch_id", F.lit(batch_id).cast("bigint")),
                batch_id,
            )
            return (
                appended,
                appended.agg(F.collect_set(F.expr(_ORDER_PARTITION))).first()[0],
            )

        (new_items, item_partitions), (new_orders, order_partitions) = run_concurrently(
            warehouse.spark,
            partial(append_history, items_table),
            partial(append_history, orders_table),
        )
        previous_items = warehouse.read(items_table, partitions=order_partitions).where(
            F.col("batch_id") < batch_id
        )
        joined = join_orders(
            new_items, warehouse.read(orders_table, partitions=item_partitions)
        ).union(join_orders(previous_items, new_orders))
        warehouse.append(sink.table, joined, batch_id)

    warehouse.create(
        sink.table,
        join_orders(
            warehouse.read(items_table), warehouse.read(orders_table)
        ).schema.toDDL(),
    )
    tagged_items, tagged_orders = (
        df.withColumn("side", F.lit(table)) for table, df in streams.items()
    )
    return sink.for_each_batch(
        tagged_items.unionByName(tagged_orders, allowMissingColumns=True).dropna(
            subset="order_id"
        ),
        process_batch,
    )


def keep_customer_lifetime(orders: DataFrame, sink: TableSink) -> StreamingQuery:
    """Maintain each customer's lifetime order count and spend. Duplicate rows count once, however late they arrive.

    Streaming aggregations do not support distinct counts, and a set of ids per customer would grow unbounded for a
    walk-in account. Instead, the first occurrence of each order id adds a marker row that the aggregation counts.
    """
    customer_orders = orders.where(F.col("customer").isNotNull())
    amounts = staging.stage_orders(deduplicate_stream(customer_orders))
    distinct_order_ids = deduplicate_stream(
        staging.stage_orders(customer_orders).select("customer_id", "order_id").dropna()
    )
    combined = amounts.unionByName(
        distinct_order_ids.withColumn("new_order", F.lit(True)),
        allowMissingColumns=True,
    )
    lifetime_totals = combined.groupBy("customer_id").agg(
        *marts.lifetime_aggregates(F.count("new_order"))
    )
    return sink.upsert(marts.with_customer_type(lifetime_totals), ["customer_id"])


def keep_store_daily_revenue(
    orders: DataFrame, stores: DataFrame, sink: TableSink
) -> StreamingQuery:
    """Maintain deduplicated daily order counts, revenue and tax per store. Late rows count toward their order date."""
    keys = ["location_id", "order_date"]
    deduplicated = staging.stage_orders(
        deduplicate_stream(orders.dropna(subset=["store_id", "ordered_at"]))
    )
    daily_totals = deduplicated.groupBy(*keys).agg(
        F.count("*").alias("order_count"),
        marts.dollar_total("subtotal_cents").alias("revenue_pretax"),
        marts.dollar_total("tax_paid_cents").alias("tax_paid"),
        marts.dollar_total("order_total_cents").alias("revenue"),
    )
    enriched = daily_totals.join(staging.stage_locations(stores), "location_id", "left")
    return sink.upsert(
        enriched.select(*keys, "location_name", *daily_totals.drop(*keys).columns), keys
    )
