import math
import zlib
from statistics import mean

import pytest
import zstandard
from pyspark.sql.functions import lit

from tests.llm.frames import column, make_documents_df, plan, with_conflicting_columns
from touchline.llm.frames import read_table
from touchline.llm.quality import fit_quality, score_quality


def test_training_handles_edge_case_rows_single_class_and_empty_input(spark, prose):
    docs = with_conflicting_columns(
        make_documents_df(spark, [prose(50), prose(50), None, "", "x"]),
        "label",
        "quality",
    )
    label_rows = [
        (0, 1),
        (0, 1),
        (1, 1),
        (2, 0),
        (3, 0),
        (4, None),
        (4, 7),
        (None, 0),
        (99, 0),
    ]
    labels = spark.createDataFrame(label_rows, "doc_id bigint, quality int").withColumn(
        "text", lit("mine")
    )
    assert column(
        score_quality(docs, fit_quality(docs.union(docs), labels)), "predicted"
    ) == [1, 1, 0, 0, 1]
    empty_model = fit_quality(docs.limit(0), labels.limit(0))
    assert column(score_quality(docs, empty_model), "score") == [0.5, 0.5, 0, 0, 0.5]
    assert score_quality(docs.limit(0), empty_model).collect() == []
