"""DataFrame helpers for the corpus operator tests."""

from pyspark.sql.functions import lit

# Names that operators use for their temporary columns, and names that need quoting.
CONFLICTING_COLUMN_NAMES = [
    *(
        "_fields",
        "_leaks",
        "_stays",
        "_place",
        "_salt",
        "_document",
        "_line_numbers",
        "count",
        "n",
        "key",
        "head",
    ),
    *(
        "cell",
        "line",
        "lines",
        "half",
        "words",
        "digest",
        "leaves",
        "branch",
        "component",
        "a.b",
        "a`b",
    ),
]


def make_documents_df(spark, texts):
    """Create a DataFrame with one document per text and `doc_id` starting at 0."""
    return spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")


def with_conflicting_columns(df, *extra_names):
    return df.withColumns(
        dict.fromkeys([*CONFLICTING_COLUMN_NAMES, *extra_names], lit("mine"))
    )


def assert_conflicting_columns_preserved(rows):
    assert rows and all(
        row[name] == "mine" for row in rows for name in CONFLICTING_COLUMN_NAMES
    )


def column(df, name, by="doc_id"):
    """Collect column `name` as a list, sorted by column `by`."""
    return [
        row[name]
        for row in sorted(df.select(by, name).collect(), key=lambda row: row[by])
    ]


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()
