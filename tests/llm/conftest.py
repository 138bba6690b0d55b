import random

import pyarrow.parquet as pq
import pytest


@pytest.fixture(scope="session")
def sample_rows(sample_dir):
    """Return a function that reads a sample table as a list of dicts."""
    return lambda table_name: pq.read_table(
        f"{sample_dir}/{table_name}.parquet"
    ).to_pylist()


@pytest.fixture
def prose():
    """Return a function that generates `n_words` words of synthetic text, different on each call."""
    rng = random.Random(1)
    syllables = [consonant + vowel for consonant in "bdfglmnprst" for vowel in "aeiou"]
    return lambda n_words: " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(n_words)
    )
