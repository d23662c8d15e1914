"""Additive tree ensembles that support scoring and explanation."""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import cached_property
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from tabrisk.errors import ModelError
from tabrisk.models.additive import LOG_ODDS, AdditiveModel, ModelInput
from tabrisk.models.shapley import (
    Leaf,
    LeafPathEvaluator,
    LeafLookupTables,
    PathEdge,
    Test,
    expected_value,
    estimate_table_entries,
)

# Limits on the nodes loaded into one model and on the entries in its broadcast lookup tables.
MAX_NODES = 250_000
MAX_TABLE_ENTRIES = 100_000_000


class Node(NamedTuple):
    """A leaf, or an internal node that splits on the input identified by ``feature`` and ``code``.

    The root is node 1. From node n a row goes to 2n + 1 if the input exceeds ``cut``, else to 2n.
    ``cover`` is the number of training rows that reached the node.
    """

    tree_id: int
    node_no: int
    cover: int
    feature: str | None = None
    code: str | None = None
    cut: float = 0.0
    leaf_value: float = 0.0


@dataclass(frozen=True)
class TreeEnsemble(AdditiveModel):
    """A tree model whose leaf values sum to log-odds (boosted trees) or to a probability (single tree or forest)."""

    base_margin: float
    fill_values: Mapping[str, str]
    nodes: Sequence[Node]
    importances: Mapping[str, float] = field(default_factory=dict)
    unit: str = LOG_ODDS

    importance_type = "impurity_importance"

    def __post_init__(self):
        unknown_predictors = sorted(
            {model_input.feature for model_input in self.inputs} - set(self.fill_values)
        )
        if unknown_predictors:
            raise ModelError(
                f"The trees test predictors that the model does not list: {', '.join(unknown_predictors)}"
            )

    @cached_property
    def inputs(self) -> list[ModelInput]:
        """The inputs used in at least one split, sorted by name."""
        split_inputs = {
            ModelInput(node.feature, node.code)
            for node in self.nodes
            if node.feature is not None
        }
        return sorted(split_inputs, key=lambda model_input: model_input.name)

    @property
    def base_value(self) -> float:
        """The expected margin when no feature values are known."""
        return self.base_margin + expected_value(self._leaves)

    def explainer(self) -> "TreeEnsemble":
        """Return this model, or raise ``ModelError`` if its lookup tables would be too large."""
        if estimate_table_entries(self._leaves) > MAX_TABLE_ENTRIES:
            raise ModelError("The trees are too many or too deep to be explained")
        return self

    def terms(self, explaining: bool) -> LeafLookupTables | LeafPathEvaluator:
        """Return lookup tables. If they would be too large, scoring falls back to evaluating each leaf path."""
        if explaining or estimate_table_entries(self._leaves) <= MAX_TABLE_ENTRIES:
            return LeafLookupTables(
                self.explainer()._leaves, self.base_margin, explaining
            )
        return LeafPathEvaluator(self._leaves, self.base_margin)

    def with_leaf(self, df: DataFrame, output_col: str, tree_id: int = 0) -> DataFrame:
        """Add a column with the node number of the leaf that each row reaches in the given tree."""
        nodes = [
            node._replace(leaf_value=node.node_no)
            for node in self.nodes
            if node.tree_id == tree_id
        ]
        leaf_id_model = replace(self, base_margin=0.0, nodes=nodes)
        leaf_id = leaf_id_model._per_row(
            df, lambda terms, inputs: pa.array(terms.margins(inputs)), "double", False
        )
        return df.withColumn(output_col, leaf_id.cast("int"))

    @cached_property
    def _leaves(self) -> list[Leaf]:
        nodes_by_key = {(node.tree_id, node.node_no): node for node in self.nodes}
        input_indices = {
            model_input: index for index, model_input in enumerate(self.inputs)
        }

        def get_node(tree_id: int, node_no: int) -> Node:
            if (tree_id, node_no) not in nodes_by_key:
                raise ModelError(f"Tree {tree_id} lacks node {node_no}")
            return nodes_by_key[tree_id, node_no]

        def iter_leaves(node: Node, path: tuple[PathEdge, ...]) -> Iterator[Leaf]:
            if node.feature is None:
                yield Leaf(node.leaf_value, path)
                return
            condition = Test(input_indices[node.feature, node.code], node.cut)
            for exceeds in (False, True):
                child_node = get_node(node.tree_id, 2 * node.node_no + exceeds)
                yield from iter_leaves(
                    child_node,
                    (
                        *path,
                        PathEdge(condition, exceeds, child_node.cover / node.cover),
                    ),
                )

        tree_ids = sorted({node.tree_id for node in self.nodes})
        return [
            leaf
            for tree_id in tree_ids
            for leaf in iter_leaves(get_node(tree_id, 1), ())
        ]
