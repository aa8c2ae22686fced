"""Generic readers, catalog operations and reshaping."""

import datetime as dt
import json

import pytest

from civitas.operators.reshape import flatten_structs
from civitas.plans import catalog
from civitas.schemas import REVIEWS, TAX_CLIMATE
from civitas.sources import tables
from tests.oracle import data_dir


def test_flatten_nested_records(spark):
    records = tables.read_table(spark, data_dir("odd"), tables.BUSINESS_RECORDS)
    flat = flatten_structs(records)
    assert "attributes.BusinessParking.garage" in flat.columns and "hours.Monday" in flat.columns
    assert dict(flat.dtypes)["categories"] == "array<string>"
    assert flat.count() == records.count()
    assert "attributes" not in flat.columns
    with pytest.raises(ValueError):
        flatten_structs(spark.createDataFrame([((1,), 2)], "a struct<b:int>, `a.b` int"))


def test_catalog_create_insert_drop(spark):
    catalog.drop_table(spark, TAX_CLIMATE.name)
    catalog.create_table(spark, TAX_CLIMATE)
    catalog.create_table(spark, TAX_CLIMATE)
    shuffled = spark.createDataFrame([(5, "Alpha", 1, 2, 3, 4, 6)], "sales_tax_rank int, state string, overall_rank int, "
                                     "corporate_tax_rank int, individual_income_tax_rank int, property_tax_rank int, "
                                     "unemployment_insurance_tax_rank int")
    catalog.insert_select(shuffled, TAX_CLIMATE)
    row = spark.table(TAX_CLIMATE.name).first()
    assert (row.state, row.overall_rank, row.sales_tax_rank) == ("Alpha", 1, 5)
    catalog.drop_table(spark, TAX_CLIMATE.name)
    catalog.drop_table(spark, TAX_CLIMATE.name)
    assert not spark.catalog.tableExists(TAX_CLIMATE.name)
