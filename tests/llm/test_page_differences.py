"""What page differencing finds when no markup names the article, and what it costs on long pages."""

import os
import random
import tracemalloc
from collections import Counter

from pyspark.sql import functions as F

from kinship.llm import page_text


def lines_of(pages):
    return {r.page_id: Counter(r.text.split("\n")) for r in page_text.extract_text(pages).collect()}


def size(lines):
    return sum(len(line) * n for line, n in lines.items())


def test_articles_are_found_without_their_marks(spark, data_dir):
    """Nearest pages alone tell nearly all of the marked text from the frame, and let no frame in."""
    pages = spark.read.parquet(os.path.join(data_dir, "sf0.01", "pages.parquet"))
    bare = pages.withColumn("html", F.regexp_replace("html", r"(?i)<(/?)(article|main)\b", "<$1div"))
    marked, found = lines_of(pages), lines_of(bare)
    both = sum(size(marked[page] & found[page]) for page in marked)
    assert both >= 0.99 * sum(map(size, marked.values())) and both >= 0.99 * sum(map(size, found.values()))


def test_long_pages_need_little_memory():
    rng = random.Random(4)
    page = [str(rng.randrange(30_000)) for _ in range(20_000)]
    other = [line for line in page if rng.random() < 0.9]
    tracemalloc.start()
    try:
        shared = page_text.shared_lines(page, other)
        most = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert len(shared) == len(other) and most < 16_000_000
