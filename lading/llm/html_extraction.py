"""Extract the main text of web pages with a conditional random field over their leaf blocks."""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lading.llm.block_features import EDGE_KINDS, extract_block_features
from lading.llm.chain_crf import Chain, ChainCrf
from lading.llm.html_blocks import Element, extract_leaf_blocks
from lading.llm.page_layouts import LABEL_ATTRIBUTE, generate_synthetic_pages
from lading.workspace import checkpoint

SOURCE_PAGES = 200
TRAINING_CHAINS = 1_200

# Maximum blocks per training chain. Longer pages are split to bound the chain size.
_CHAIN_BLOCKS = 128
_CHAIN_SCHEMA = (
    "features array<array<string>>, edges array<long>, labels array<boolean>"
)


@dataclass(frozen=True)
class MainTextModel:
    crf: ChainCrf

    @classmethod
    def fit(
        cls, labelled: DataFrame, max_chains: int = TRAINING_CHAINS
    ) -> "MainTextModel":
        """Train on an ``html`` column whose elements are labelled with a ``data-label`` attribute.

        A block is main text if its nearest enclosing label is ``main``. Features are extracted on
        the executors, and the weights are fitted on at most ``max_chains`` chains, sampled by hash.
        """

        def extract_chains(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for html in (html for batch in batches for html in batch["html"]):
                if chains := list(_labelled_chains(html.as_py() or "")):
                    yield pa.RecordBatch.from_pylist(
                        [chain._asdict() for chain in chains]
                    )

        chains_df = labelled.select("html").mapInArrow(extract_chains, _CHAIN_SCHEMA)
        sample = chains_df.orderBy(F.xxhash64("features", "labels")).take(max_chains)
        return cls(ChainCrf.fit([Chain(*row) for row in sample], EDGE_KINDS))

    def extract(self, html: str | None) -> str:
        blocks = extract_leaf_blocks(html or "")
        labels = self.crf.decode(*extract_block_features(blocks))
        return " ".join(block.text for block, is_main in zip(blocks, labels) if is_main)

    def main_text(self, html: Column | str) -> Column:
        """Return the full page's main-text blocks joined by spaces.

        Null input or a page with no main blocks gives an empty string. Rows are processed
        independently, with no shuffle. Malformed markup is parsed on a best-effort basis.
        """

        @F.arrow_udf("string")
        def main_text(pages: pa.Array) -> pa.Array:
            return pa.array((self.extract(page.as_py()) for page in pages), pa.string())

        return main_text(html)


def generate_training_pages(
    pages: DataFrame,
    html_col: str = "html",
    max_sources: int = SOURCE_PAGES,
    num_pages: int = TRAINING_CHAINS,
) -> DataFrame:
    """Generate about ``num_pages`` rows of labelled ``html`` from up to ``max_sources`` pages.

    Only the source pages' text is used, never their markup. Add hand-labelled pages if available.
    """
    rows = pages.select(
        F.col(html_col).alias("html"), F.xxhash64(html_col).alias("seed")
    ).dropna()
    seeds = checkpoint(
        rows.select("seed").distinct().orderBy("seed").limit(max_sources)
    )
    num_layouts = math.ceil(num_pages / max(seeds.count(), 1))

    def generate_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            if texts := [
                block.text
                for block in extract_leaf_blocks(row["html"])
                if not block.link_chars
            ]:
                yield pa.record_batch(
                    {"html": generate_synthetic_pages(texts, row["seed"], num_layouts)}
                )

    sources = rows.join(F.broadcast(seeds), "seed").dropDuplicates(["seed"])
    return sources.mapInArrow(generate_pages, "html string")


def _labelled_chains(html: str) -> Iterator[Chain]:
    blocks = extract_leaf_blocks(html)
    features, edges = extract_block_features(blocks)
    labels = [_is_labelled_main(block.element) for block in blocks]
    for start in range(0, len(blocks), _CHAIN_BLOCKS):
        yield Chain(
            *(seq[start : start + _CHAIN_BLOCKS] for seq in (features, edges, labels))
        )


def _is_labelled_main(element: Element) -> bool:
    while LABEL_ATTRIBUTE not in element.attributes and element.parent:
        element = element.parent
    return element.attributes.get(LABEL_ATTRIBUTE) == "main"
