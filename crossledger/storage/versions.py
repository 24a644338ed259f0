"""Classification versions imported from plain sheets, stored in the output directory alongside their accounts."""

from pyspark.sql import functions as F

from crossledger.operators.regions import Classification, in_versions
from crossledger.operators.reshape import union_by_name
from crossledger.sources.inputs import Inputs
from crossledger.storage.journal import Journal
from crossledger.storage.output import Output


class AddedVersionStore:
    """Stores ``region_map`` and ``region_set`` in a directory per added version. A journal tracks the active ones."""

    def __init__(self, output: Output):
        self._output = output
        self._journal = Journal(output.spark, output.path("versions/_current"))

    def holds(self, version: str, regions: Classification) -> bool:
        """Return whether the version is stored with exactly this region map and region list."""
        return self._folders().get(version) == _content_hash_name(regions)

    def add(self, version: str, regions: Classification) -> None:
        """Add or replace a version. Its region map and region list are committed atomically."""
        folder = _content_hash_name(regions)
        self._output.save(f"{folder}/region_map.parquet", regions.region_map)
        self._output.save(f"{folder}/region_set.parquet", regions.region_set)
        self._journal.record(self._folders() | {version: folder})

    def extend(self, inputs: Inputs) -> Inputs:
        """Return ``inputs`` with the added versions merged in, overriding existing versions of the same name."""
        folders = self._folders()
        if not folders:
            return inputs
        added_classifications = [
            Inputs(inputs.spark, self._output.path(folder)).regions
            for folder in folders.values()
        ]
        base_regions = inputs.regions
        not_overridden = ~in_versions(list(folders))
        regions = Classification(
            union_by_name(
                [
                    base_regions.region_map.where(not_overridden),
                    *(added.region_map for added in added_classifications),
                ]
            ),
            union_by_name(
                [
                    base_regions.region_set.where(not_overridden),
                    *(added.region_set for added in added_classifications),
                ]
            ),
        )
        return inputs.replacing(
            regions=regions, versions=sorted({*inputs.versions, *folders})
        )

    def _folders(self) -> dict[str, str]:
        return self._journal.latest() or {}


def _content_hash_name(regions: Classification) -> str:
    """Return a directory name based on a content hash that is independent of row order."""
    combined_df = union_by_name([regions.region_map, regions.region_set])
    checksum = combined_df.agg(
        F.sum(F.xxhash64(F.to_json(F.struct("*"))).cast("decimal(38, 0)"))
    ).first()[0]
    return f"versions/{int(checksum or 0) % 2**64:016x}"
