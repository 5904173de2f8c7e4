"""Reference implementations of the decision graph queries, using fixed-point iteration over all nodes."""

import math
from collections import defaultdict


class Graph:
    def __init__(self, tables):
        self.is_max = {
            node["node_id"]: node["is_max"] for node in tables["graph_nodes"]
        }
        scores = {node["node_id"]: node["leaf_score"] for node in tables["graph_nodes"]}
        self.leaves = {
            node: score
            for node, score in scores.items()
            if score is not None and math.isfinite(score)
        }
        self.edges = {
            (edge["parent_id"], edge["action"], edge["child_id"])
            for edge in tables["graph_edges"]
        }
        self.choices = defaultdict(list)
        for parent, action, child in sorted(self.edges):
            if parent in scores and child in scores and parent not in self.leaves:
                self.choices[parent].append((action, child))
        self.value, self.height = {}, {}
        while solvable_nodes := [
            node for node in scores if node not in self.value and self.can_solve(node)
        ]:
            for node in solvable_nodes:
                children = [child for _, child in self.choices[node]]
                self.value[node] = (
                    self.best(node, children)
                    if children
                    else self.leaves.get(node, 0.0)
                )
                self.height[node] = max(
                    (self.height[child] + 1 for child in children), default=0
                )

    def can_solve(self, node):
        return all(child in self.value for _, child in self.choices[node])

    def best(self, node, children):
        return (max if self.is_max[node] else min)(
            self.value[child] for child in children
        )

    def choice(self, node):
        return next(
            choice
            for choice in self.choices[node]
            if self.value[choice[1]] == self.value[node]
        )


def minimax_rollup(tables):
    graph = Graph(tables)
    return [
        (node, graph.value.get(node), graph.height.get(node)) for node in graph.is_max
    ]


def graph_best_action(tables):
    graph = Graph(tables)
    for node, value in graph.value.items():
        if choices := graph.choices[node]:
            best_choice = graph.choice(node)
            alternatives = [choice[1] for choice in choices if choice != best_choice]
            yield node, *best_choice, value, len(choices), (
                abs(value - graph.best(node, alternatives)) if alternatives else None
            )


def graph_best_lines(tables):
    graph = Graph(tables)
    children = {child for choices in graph.choices.values() for _, child in choices}
    for root in graph.value.keys() - children:
        node, actions = root, []
        while graph.choices[node]:
            action, node = graph.choice(node)
            actions.append(str(action))
        yield root, graph.value[root], len(actions), ",".join(actions), node


def graph_validation(tables):
    graph = Graph(tables)
    endpoints = {node for parent, _, child in graph.edges for node in (parent, child)}
    parents = {parent for parent, _, _ in graph.edges}
    yield from ((node, "unknown_node") for node in endpoints - graph.is_max.keys())
    for node, is_max in graph.is_max.items():
        choices = graph.choices[node]
        violations = {
            "leaf_with_edges": node in graph.leaves and node in parents,
            "dead_end": node not in graph.leaves and not choices,
            "no_side": choices and is_max is None,
            "ambiguous_action": len(dict(choices)) < len(choices),
            "unresolved": node not in graph.value,
        }
        yield from (
            (node, violation) for violation, applies in violations.items() if applies
        )
