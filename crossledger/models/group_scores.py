"""Per-task scoring for group suggestions: scores one tile of economies against groups."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Groups per top-level block, and the branching factor for splitting blocks recursively. These affect performance only.
_BLOCK_GROUPS = 512
_BLOCK_PARTS = 8

# Scores equal to this many decimals are tied. The tolerance keeps rounding errors from pruning a block.
_DECIMALS = 9
_SCORE_TOLERANCE = 1e-6

# Degrees of freedom of the t distribution, whose heavy tails keep a single outlier from dominating the score.
_DEGREES_OF_FREEDOM = 8

_RESULT_SCHEMA = pa.schema(
    {"economy": pa.string(), "score": pa.float64(), "group": pa.string()}
)


def best_proposed(economies: pa.Table, groups: pa.Table) -> pa.Table:
    """Return the best ``score`` and ``group`` for each ``economy`` among its ``proposed`` candidates in ``groups``."""
    tile = _Tile(economies, groups, np.full(len(economies), -np.inf))
    economy_indices = pc.list_parent_indices(economies["proposed"]).to_numpy()
    group_indices = _places(pc.list_flatten(economies["proposed"]), tile.groups)
    for group in np.unique(group_indices[group_indices >= 0]):
        tile.score(group, economy_indices[group_indices == group])
    return tile.winners()


def best_of_all(economies: pa.Table, groups: pa.Table) -> pa.Table:
    """Return the best ``score`` and ``group`` for each ``economy``, omitting it if no group reaches its ``to_beat``."""
    tile = _Tile(
        economies,
        groups,
        economies["to_beat"].fill_null(-np.inf).to_numpy() - _SCORE_TOLERANCE,
    )
    if len(economies):
        tile.search()
    return tile.winners()


class _Tile:
    """Feature matrices for a batch of economies and groups, with each economy's best group so far."""

    def __init__(self, economies: pa.Table, groups: pa.Table, to_beat: np.ndarray):
        groups = groups.sort_by("group")
        self.economies = economies["economy"]
        self.groups = groups["group"].combine_chunks()
        traits = (
            pc.struct_field(pc.list_flatten(economies["traits"]), "trait")
            .unique()
            .sort()
        )
        self.z, self.bins = _to_feature_matrices(
            economies["traits"], traits, "z", "bin"
        )
        self.means, self.variances = _to_feature_matrices(
            groups["shapes"], traits, "mean", "variance"
        )
        self.priors, self.background = np.log(
            groups["members"].to_numpy()
        ), _student_t_log_density(self.z, 1.0)
        self.best = to_beat
        self.winner = np.full(len(economies), -1)

    def score(self, group: int, rows: np.ndarray) -> None:
        """Score one group for the economies at ``rows``. Ties go to the group whose name sorts last."""
        log_ratios = (
            _student_t_log_density(
                self.z[rows] - self.means[group], self.variances[group]
            )
            - self.background[rows]
        )
        # Features of the same indicator are highly correlated, so each gets half weight.
        scores = np.round(
            self.priors[group] + np.nansum(log_ratios, axis=1) / 2, _DECIMALS
        )
        is_better = (scores > self.best[rows]) | (scores == self.best[rows]) & (
            group > self.winner[rows]
        )
        self.best[rows[is_better]], self.winner[rows[is_better]] = (
            scores[is_better],
            group,
        )

    def search(self) -> None:
        """Find each economy's best group by branch and bound over nested blocks of groups.

        Each group's maximum density within a cell (one bin of one feature) is precomputed, so a block's
        upper bound costs only one lookup per economy and feature.
        """
        observed = ~np.isnan(self.z)
        num_features = self.z.shape[1]
        values = self.z[observed]
        codes, inverse = np.unique(
            self.bins[observed].astype(int) * num_features + observed.nonzero()[1],
            return_inverse=True,
        )
        cell_min = np.full(len(codes), np.inf)
        cell_max = np.full(len(codes), -np.inf)
        np.minimum.at(cell_min, inverse, values)
        np.maximum.at(cell_max, inverse, values)
        # Missing features map to a trailing zero cell for economies, and to the background distribution for groups.
        cells = np.full(self.z.shape, len(codes))
        cells[observed] = inverse
        means = np.nan_to_num(self.means)
        variances = np.nan_to_num(self.variances, nan=1.0)
        background_scores = np.nansum(self.background, axis=1) / 2 - _SCORE_TOLERANCE

        def search_block(
            block: np.ndarray, max_densities: np.ndarray, rows: np.ndarray
        ) -> None:
            size = -(-len(block) // _BLOCK_PARTS)
            parts = [slice(start, start + size) for start in range(0, len(block), size)]
            part_maxima = np.stack(
                [max_densities[part].max(axis=0) for part in parts], axis=1
            )
            bounds = np.tile(
                [self.priors[block[part]].max() for part in parts], (len(rows), 1)
            )
            for feature_cells in np.ascontiguousarray(cells[rows].T):
                bounds += part_maxima.take(feature_cells, axis=0)
            for part, bound in zip(parts, bounds.T - background_scores[rows]):
                active_rows = rows[bound >= self.best[rows]]
                if len(active_rows) and size > 1:
                    search_block(block[part], max_densities[part], active_rows)
                elif len(active_rows):
                    self.score(block[part.start], active_rows)

        # Sort groups by their most distinctive feature, so that similar groups are adjacent.
        dominant_feature = np.abs(means).argmax(axis=1)
        group_order = np.lexsort(
            (means[np.arange(len(means)), dominant_feature], dominant_feature)
        )
        for start in range(0, len(group_order), _BLOCK_GROUPS):
            block = group_order[start : start + _BLOCK_GROUPS]
            block_means, block_vars = (
                matrix[block].take(codes % num_features, axis=1)
                for matrix in (means, variances)
            )
            max_densities = (
                _student_t_log_density(
                    block_means.clip(cell_min, cell_max) - block_means, block_vars
                )
                / 2
            )
            search_block(
                block, np.pad(max_densities, ((0, 0), (0, 1))), np.arange(len(cells))
            )

    def winners(self) -> pa.Table:
        """Return the best score and group for each economy that has a match."""
        matched = np.flatnonzero(self.winner >= 0)
        columns = [
            self.economies.take(matched),
            self.best[matched],
            self.groups.take(self.winner[matched]),
        ]
        return pa.table(columns, schema=_RESULT_SCHEMA)


def _places(values: pa.ChunkedArray, value_set: pa.Array) -> np.ndarray:
    return pc.index_in(values, value_set).fill_null(-1).to_numpy()


def _to_feature_matrices(
    lists: pa.ChunkedArray, traits: pa.Array, *fields: str
) -> np.ndarray:
    """Build one matrix per struct field, with a row per list, a column per feature and NaN for missing entries."""
    entries = pc.list_flatten(lists)
    rows = pc.list_parent_indices(lists).to_numpy()
    columns = _places(pc.struct_field(entries, "trait"), traits)
    matched = columns >= 0
    matrices = np.full((len(fields), len(lists), len(traits)), np.nan)
    for matrix, field in zip(matrices, fields):
        matrix[rows[matched], columns[matched]] = pc.struct_field(
            entries, field
        ).to_numpy()[matched]
    return matrices


def _student_t_log_density(
    offset: np.ndarray, variance: np.ndarray | float
) -> np.ndarray:
    return -np.log(variance) / 2 - (_DEGREES_OF_FREEDOM + 1) / 2 * np.log1p(
        offset * offset / (variance * (_DEGREES_OF_FREEDOM - 2))
    )
