"""Model registry that stores models by name and version in a shared folder."""

from __future__ import annotations

from typing import Any

from cardrisk.models.boosting import FraudModel
from cardrisk.sources.folders import Folder

MODEL_NAME = "card_fraud"
