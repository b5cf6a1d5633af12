"""A skip-chain conditional random field (Sutton and McCallum, 2004), with loopy belief propagation."""

from dataclasses import dataclass, replace

import numpy as np

from clubledger.llm.gradient import maximise_with_adam

# Convergence threshold: stop once no message changes by more than this.
TOLERANCE = 1e-6
# Iteration cap, since messages can oscillate on cycles. A hub reaches all its tokens in one pass at any degree.
MAX_PASSES = 200


@dataclass(frozen=True)
class Graph:
    """A token graph with ``chain`` edges between adjacent tokens and ``skip`` edges between distant similar tokens.

    ``features`` has one row per feature family, holding the active feature at each node. ``chain`` has a row of
    predecessors and a row of successors. ``skip`` connects each group of similar tokens to one member, the hub,
    and has a row of hubs and a row of spokes.
    """

    features: np.ndarray
    chain: np.ndarray
    skip: np.ndarray


@dataclass(frozen=True)
class SkipChainCrf:
    """CRF log-potentials: unary ``weights`` by label and feature, and one shared pairwise matrix per edge type."""

    weights: np.ndarray
    chain: np.ndarray
    skip: np.ndarray

    @classmethod
    def fit(
        cls,
        graph: Graph,
        labels: np.ndarray,
        shape: tuple[int, int],
        l2_penalty: float = 0.1,
        steps: int = 60,
    ) -> "SkipChainCrf":
        """Maximise the L2-regularised likelihood of the labels, using beliefs to approximate the marginals.

        Self-transition scores are fixed at 0. Otherwise a long run could acquire a label from transitions alone.
        """
        n_labels, n_features = shape
        one_hot = np.eye(n_labels)[:, labels]

        def compute_gradients(*params: np.ndarray) -> list[np.ndarray]:
            model = cls(*params)
            recentred = _recentre_hubs(graph, model._unaided(graph))
            beliefs, expected = model.propagate(recentred)
            observed = [
                one_hot[:, src] @ one_hot[:, dst].T
                for src, dst in (recentred.chain, recentred.skip)
            ]
            residuals = np.tile(one_hot - beliefs, len(graph.features))
            feature_grad = np.array(
                [
                    np.bincount(graph.features.ravel(), row, n_features)
                    for row in residuals
                ]
            )
            chain_grad, skip_grad = (
                n_observed - n_expected
                for n_observed, n_expected in zip(observed, expected)
            )
            grads = [feature_grad, chain_grad * (1 - np.eye(n_labels)), skip_grad]
            return [grad - l2_penalty * param for grad, param in zip(grads, params)]

        initial_params = [
            np.zeros(shape),
            np.zeros((n_labels, n_labels)),
            np.zeros((n_labels, n_labels)),
        ]
        return cls(
            *maximise_with_adam(compute_gradients, initial_params, steps, rate=0.25)
        )

    def decode(self, graph: Graph, groups: np.ndarray, min_belief: float) -> np.ndarray:
        """Return each node's most likely label, or 0 if no label reaches ``min_belief``.

        Skip edges may propagate a label but not introduce one. Within each of the node ``groups`` (e.g. documents),
        a label is kept only if it is also predicted for at least one node without skip edges.
        """

        def predict_labels(beliefs: np.ndarray) -> np.ndarray:
            return np.where(
                beliefs.max(axis=0) >= min_belief, beliefs.argmax(axis=0), 0
            )

        chain_beliefs = self._unaided(graph)
        labels = predict_labels(self.propagate(_recentre_hubs(graph, chain_beliefs))[0])
        has_chain_support = np.zeros(
            (groups.max(initial=0) + 1, len(self.weights)), bool
        )
        has_chain_support[groups, predict_labels(chain_beliefs)] = True
        return labels * has_chain_support[groups, labels]

    def propagate(self, graph: Graph) -> tuple[np.ndarray, list[np.ndarray]]:
        """Run synchronous sum-product message passing until convergence.

        Hubs average their incoming skip messages because repeated tokens are not independent evidence. Summing would
        let many uninformative mentions outweigh any contextual cue, or reinforce each other into a spurious label.

        Returns the beliefs by label and node, and the expected label-pair counts for each edge type.
        """
        unary_scores = sum(
            self.weights.take(family, axis=1) for family in graph.features
        )
        # One edge set per edge type and direction. Sets 2k and 2k + 1 are the reverse of each other.
        edge_sets = [
            (senders, receivers, np.exp(log_potentials))
            for (src, dst), pairwise in (
                (graph.chain, self.chain),
                (graph.skip, self.skip),
            )
            for senders, receivers, log_potentials in (
                (src, dst, pairwise.T),
                (dst, src, pairwise),
            )
        ]
        messages = [
            np.zeros((len(unary_scores), len(senders))) for senders, _, _ in edge_sets
        ]
        scales = [np.ones(len(senders)) for senders, _, _ in edge_sets]
        scales[-1] /= np.bincount(graph.skip[0])[graph.skip[0]]
        scores = unary_scores
        is_active = np.ones(unary_scores.shape[1], bool)

        def compute_cavity(index: int, edges: np.ndarray) -> np.ndarray:
            """Return each sender's belief, excluding the message from its receiver."""
            return _softmax(
                scores.take(edge_sets[index][0][edges], axis=1)
                - messages[index ^ 1].take(edges, axis=1)
            )

        # Converged subgraphs are not updated, so their beliefs don't depend on the rest of the batch.
        for _ in range(MAX_PASSES):
            pending = [
                np.flatnonzero(is_active[senders]) for senders, _, _ in edge_sets
            ]
            updates = [
                np.log(edge_sets[i][2] @ compute_cavity(i, edges))
                for i, edges in enumerate(pending)
            ]
            is_active[:] = False
            for (_, receivers, _), message, scale, edges, update in zip(
                edge_sets, messages, scales, pending, updates
            ):
                delta = update - message.take(edges, axis=1)
                changed = np.flatnonzero(np.abs(delta).max(axis=0) > TOLERANCE)
                edges, delta = edges[changed], delta.take(changed, axis=1)
                message[:, edges] += delta
                for score, increment in zip(scores, delta * scale[edges]):
                    np.add.at(score, receivers[edges], increment)
                is_active[receivers[edges]] = True
            if not is_active.any():
                break

        cavities = [
            compute_cavity(i, np.arange(len(edge_set[0])))
            for i, edge_set in enumerate(edge_sets)
        ]
        expected = []
        for src_belief, dst_belief, (_, _, factor) in zip(
            cavities[0::2], cavities[1::2], edge_sets[1::2]
        ):
            expected.append(
                factor
                * (
                    src_belief
                    / (src_belief * (factor @ dst_belief)).sum(axis=0)
                    @ dst_belief.T
                )
            )
        return _softmax(scores), expected

    def _unaided(self, graph: Graph) -> np.ndarray:
        """Return the beliefs computed without skip edges."""
        return self.propagate(replace(graph, skip=graph.skip[:, :0]))[0]


def _recentre_hubs(graph: Graph, beliefs: np.ndarray) -> Graph:
    """Reassign each hub to the token in its group with the highest belief in a nonzero label."""
    (hubs, spokes), confidence = graph.skip, beliefs[1:].max(axis=0)
    order = np.lexsort((-confidence[spokes], hubs))
    best_edges = order[np.diff(hubs[order], prepend=-1) != 0]
    best_edges = best_edges[
        confidence[spokes[best_edges]] > confidence[hubs[best_edges]]
    ]
    node_map = np.arange(len(confidence))
    node_map[hubs[best_edges]], node_map[spokes[best_edges]] = (
        spokes[best_edges],
        hubs[best_edges],
    )
    return replace(graph, skip=node_map[graph.skip])


def _softmax(scores: np.ndarray) -> np.ndarray:
    exp_scores = np.exp(scores - scores.max(axis=0))
    return exp_scores / exp_scores.sum(axis=0)
