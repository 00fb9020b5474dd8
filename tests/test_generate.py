"""Generated trees have the documented sizes and layout."""

import pytest
from pyspark.sql import functions as F

from lakesync.operators import generate as G


@pytest.mark.parametrize("width,depth,t,v,namespaces,tables,views", [
    (2, 4, 5, 3, 15, 40, 24), (2, 3, 5, 3, 7, 20, 12), (10, 2, 3, 3, 11, 30, 30), (1, 1000, 7, 4, 1000, 7, 4)])
def test_sizes_follow_the_formulas(spark, width, depth, t, v, namespaces, tables, views):
    ns = G.generate_hierarchy(spark, width, depth)
    assert ns.count() == namespaces == G.tree_size(width, depth)
    assert G.generate_tables(spark, width, depth, t, "s3://b").count() == tables
    assert G.generate_views(spark, width, depth, v, t, "s3://b", 0).count() == views
    depths = ns.select(F.max(F.size("namespace"))).collect()[0][0]
    assert depths == depth


def test_worked_example_location(spark):
    tb = G.generate_tables(spark, 2, 4, 5, "s3://base").where(F.col("name") == "T_22").collect()[0]
    assert tb["location"] == "s3://base/C_0/NS_0/NS_2/NS_5/NS_11/T_22"
    assert tb["namespace"] == ["NS_0", "NS_2", "NS_5", "NS_11"]
    assert [f["name"] for f in tb["fields"]][:2] == ["column1", "column2"] and tb["identifier_field_ids"] == [1]
    assert tb["properties"]["InitialAttribute_3"] == "3"


def test_cap_and_view_numbering(spark):
    assert G.generate_tables(spark, 2, 4, 5, "b", max_tables=7).count() == 7
    names = [r["name"] for r in G.generate_views(spark, 2, 2, 3, 2, "b", 0).orderBy("node", "name").collect()]
    assert names == ["V_0", "V_1", "V_2", "V_2", "V_3", "V_4"]


def test_largest_documented_tree(spark):
    assert G.generate_hierarchy(spark, 2, 20, properties=0).count() == 1_048_575
    tables = G.generate_tables(spark, 2, 20, 4, "s3://b", columns=1, properties=0)
    assert tables.count() == 2_097_152
    assert tables.select(F.max(F.size("namespace"))).collect()[0][0] == 20
