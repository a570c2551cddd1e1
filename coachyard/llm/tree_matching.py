"""Simple tree matching (Yang, 1991): the maximum top-down, order-preserving alignment of two DOM trees."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Callable
from itertools import takewhile
from operator import attrgetter
from typing import NamedTuple

from coachyard.llm.dom import Node

Alignment = list[tuple[Node, Node]]


class _Chain(NamedTuple):
    """Partial alignment of `size` pairs: the subtree `pairs` for the child at `column`, plus the predecessor `before`."""

    column: int
    size: int
    pairs: Alignment
    before: _Chain | None


def prune_tree(node: Node, predicate: Callable[[Node], bool]) -> Node:
    """Copy an element, keeping only blocks that satisfy `predicate` and their ancestors. Blocks are not copied."""
    pruned = Node(node.tag, node.label, node.is_furniture)
    for child in node.children:
        if not child.tag:
            if predicate(child):
                pruned.children.append(child)
        elif (subtree := prune_tree(child, predicate)).children:
            pruned.children.append(subtree)
    return pruned


def align_blocks(left: Node, right: Node) -> Alignment:
    """Return the pairs of equal blocks at aligned positions in the two trees.

    Subtrees that share no text with the other page cannot contain a match, so they are pruned first.
    """
    shared_texts = _texts(left) & _texts(right)
    if not shared_texts:
        return []
    left, right = (
        prune_tree(tree, lambda block: block.label in shared_texts)
        for tree in (left, right)
    )
    return [
        (left_node, right_node)
        for left_node, right_node in match_trees(left, right)
        if not left_node.tag
    ]


def match_trees(left: Node, right: Node) -> Alignment:
    """Return the maximum order-preserving matching of nodes with equal labels and matched parents.

    Non-identical children are matched only if they share a text, since otherwise they cannot contain a constant block.
    """
    if left.label != right.label or left.tag != right.tag:
        return []
    # Greedily matching identical leading and trailing subtrees is optimal and covers most of a template.
    left_nodes = left.children
    right_nodes = right.children
    prefix = _match_common_prefix(left_nodes, right_nodes)
    suffix = _match_common_prefix(
        left_nodes[len(prefix) :][::-1], right_nodes[len(prefix) :][::-1]
    )
    unmatched = (
        children[len(prefix) : len(children) - len(suffix)]
        for children in (left_nodes, right_nodes)
    )
    exact_matches = (
        pair
        for left_node, right_node in prefix + suffix
        for pair in _zip_subtrees(left_node, right_node)
    )
    return [(left, right), *exact_matches, *_match_children(*unmatched)]


def _match_common_prefix(left_nodes: list[Node], right_nodes: list[Node]) -> Alignment:
    return list(
        takewhile(lambda pair: _subtrees_equal(*pair), zip(left_nodes, right_nodes))
    )


def _subtrees_equal(one: Node, other: Node) -> bool:
    roots_match = (
        one.label == other.label
        and one.tag == other.tag
        and len(one.children) == len(other.children)
    )
    return roots_match and all(map(_subtrees_equal, one.children, other.children))


def _zip_subtrees(one: Node, other: Node) -> Alignment:
    return [
        (one, other),
        *(
            pair
            for child_pairs in map(_zip_subtrees, one.children, other.children)
            for pair in child_pairs
        ),
    ]


def _match_children(left_nodes: list[Node], right_nodes: list[Node]) -> Alignment:
    """Align children by sparse dynamic programming over pairs that share a text (Jacobson and Vo, 1992)."""
    if not left_nodes or not right_nodes:
        return []
    inverted_index = defaultdict(list)
    for column, right_node in enumerate(right_nodes):
        for text in _texts(right_node):
            inverted_index[right_node.label, text].append(column)
    # Non-dominated chains, ascending in both column and size.
    chains = [_Chain(-1, 0, [], None)]
    for left_node in left_nodes:
        for column in sorted(
            {
                column
                for text in _texts(left_node)
                for column in inverted_index[left_node.label, text]
            },
            reverse=True,
        ):
            _extend_best_chain(
                chains, column, match_trees(left_node, right_nodes[column])
            )
    pairs, chain = [], chains[-1]
    while chain:
        pairs += chain.pairs
        chain = chain.before
    return pairs


def _extend_best_chain(chains: list[_Chain], column: int, pairs: Alignment) -> None:
    """Extend the best chain that ends before `column`, replacing any chains that the result dominates."""
    index = bisect_left(chains, column, key=attrgetter("column"))
    chain = _Chain(
        column, chains[index - 1].size + len(pairs), pairs, chains[index - 1]
    )
    if (
        index == len(chains)
        or chains[index].column > column
        or chains[index].size < chain.size
    ):
        chains[index : bisect_right(chains, chain.size, key=attrgetter("size"))] = [
            chain
        ]


def _texts(node: Node) -> set[str]:
    return {block.label for block in node.blocks()}
