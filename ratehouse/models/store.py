"""Model persistence as versioned JSON files in the warehouse. Older versions are retained."""

from typing import Any

from ratehouse.sources.files import HadoopFolder
from ratehouse.warehouse import Warehouse


def _list_versions(folder: HadoopFolder, name: str) -> list[str]:
    return sorted(file for file in folder.names_in(name) if file.endswith(".json"))


def save_model(warehouse: Warehouse, name: str, model: dict[str, Any]) -> None:
    """Save a model as the next version under `name`."""
    folder = HadoopFolder(warehouse.spark, warehouse.model_folder)
    folder.create_json(
        f"{name}/{len(_list_versions(folder, name)) + 1:06d}.json", model
    )


def load_model(warehouse: Warehouse, name: str) -> dict[str, Any]:
    """Load the latest version saved under `name`."""
    folder = HadoopFolder(warehouse.spark, warehouse.model_folder)
    if not (versions := _list_versions(folder, name)):
        raise FileNotFoundError(
            f"No model named {name} has been trained in {warehouse.root}."
        )
    return folder.read_json(f"{name}/{versions[-1]}")
