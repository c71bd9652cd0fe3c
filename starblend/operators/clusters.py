"""Business clusters, computed as the connected components of the graph of strongly similar businesses."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count

from starblend.operators.components import connected_components
from starblend.operators.correlations import Correlations
from starblend.operators.joins import lookup_join
from starblend.operators.overlaps import BLOCK_SIZE
from starblend.operators.ratings import ITEM


def similar_item_clusters(
    matrix: DataFrame, min_common: int = 5, block: int = BLOCK_SIZE
) -> DataFrame:
    """Return each rated business's `cluster_id` (the lowest id in its cluster), `cluster_size` and degree `n_links`.

    Edges from very long rating histories are counted and traversed per equivalence class instead of being enumerated.
    """
    edges, degrees = Correlations.of(matrix, ITEM, min_common, block=block).graph()
    components = connected_components(edges)
    labelled = (
        matrix.select(ITEM)
        .distinct()
        .join(components.toDF(ITEM, "root"), ITEM, "left")
        .join(degrees, ITEM, "left")
        .withColumn("cluster_id", coalesce("root", ITEM))
    )
    non_root_labels = components.select(col("root").alias("cluster_id"))
    cluster_sizes = non_root_labels.groupBy("cluster_id").agg(
        (count("*") + 1).alias("cluster_size")
    )
    with_sizes = lookup_join(
        labelled, cluster_sizes, ["cluster_id"], skewed_like=non_root_labels
    )
    return with_sizes.select(ITEM, "cluster_id", "cluster_size", "n_links").fillna(
        {"cluster_size": 1, "n_links": 0}
    )
