"""Feature specifications: which columns a job reads, casts, encodes and predicts.

A spec is immutable and drives every step of a job: cleaning, encoding,
assembly and training. Two specs ship with the library, one per input layout.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class FeatureSpec:
    """Column roles of one input table.

    categorical: text features, imputed with ``'unknown'`` and index-encoded.
    numeric: text features cast to double and imputed with ``0.0``.
    boolean: text flags read as booleans and encoded as ``<name>_num`` (1.0 / 0.0).
    label: the class column; never imputed, NULL is its own class.
    key: row identifier carried through untouched (never a feature).
    label_first: put the label right after the key in cleaned output
        (otherwise it comes last).
    strict_assembly: fail on a NULL or NaN vector slot instead of keeping NaN.
    max_depth, max_bins, seed: decision-tree settings of the job.
    """

    name: str
    categorical: tuple[str, ...]
    numeric: tuple[str, ...]
    label: str
    key: str | None = None
    boolean: tuple[str, ...] = ()
    label_first: bool = True
    strict_assembly: bool = False
    max_depth: int = 5
    max_bins: int = 32
    seed: int = 42

    @property
    def indicators(self) -> tuple[str, ...]:
        """Names of the 0/1 columns that replace the boolean flags."""
        return tuple(f"{c}_num" for c in self.boolean)

    @property
    def numeric_features(self) -> tuple[str, ...]:
        """Numeric vector slots in order: cast numerics, then indicators."""
        return self.numeric + self.indicators

    @property
    def raw_columns(self) -> tuple[str, ...]:
        """The raw text columns a job selects, label included, in the order an
        export delivers them: label, numerics, categories, flags."""
        return (self.label,) + self.numeric + self.categorical + self.boolean

    @property
    def index_columns(self) -> tuple[str, ...]:
        """Names of the category index columns, in vector order."""
        return tuple(f"{c}_idx" for c in self.categorical)

    @property
    def label_index(self) -> str:
        """Name of the indexed label column."""
        return f"{self.label}_idx"

    @property
    def slot_sources(self) -> tuple[str, ...]:
        """Source column of every feature-vector slot, in slot order."""
        return self.categorical + self.numeric_features

    def clean_columns(self, with_key: bool = True) -> tuple[str, ...]:
        """Column order of a cleaned table."""
        features = self.categorical + self.numeric_features
        body = (self.label,) + features if self.label_first else features + (self.label,)
        if with_key and self.key:
            return (self.key,) + body
        return body


# The viewing-record layout: five categorical and four numeric text features,
# one boolean flag, and the subscription plan as the label.
VIEWING = FeatureSpec(
    name="viewing",
    categorical=("device_type", "action", "quality", "user_rating", "genre_primary"),
    numeric=("watch_duration_minutes", "progress_percentage", "age", "monthly_spend"),
    boolean=("is_active",),
    label="subscription_plan",
    key="view_id",
    label_first=True,
    strict_assembly=False,
    max_bins=32,
)

# The 42 fields of the classic network-connection record layout, in file order.
CONNECTION_FIELDS = (
    "duration", "protocol_type", "service", "flag", "src_bytes", "dst_bytes", "land",
    "wrong_fragment", "urgent", "hot", "num_failed_logins", "logged_in", "num_compromised",
    "root_shell", "su_attempted", "num_root", "num_file_creations", "num_shells",
    "num_access_files", "num_outbound_cmds", "is_host_login", "is_guest_login",
    "count", "srv_count", "serror_rate", "srv_serror_rate", "rerror_rate", "srv_rerror_rate",
    "same_srv_rate", "diff_srv_rate", "srv_diff_host_rate", "dst_host_count",
    "dst_host_srv_count", "dst_host_same_srv_rate", "dst_host_diff_srv_rate",
    "dst_host_same_src_port_rate", "dst_host_srv_diff_host_rate", "dst_host_serror_rate",
    "dst_host_srv_serror_rate", "dst_host_rerror_rate", "dst_host_srv_rerror_rate",
    "label",
)

# Categorical fields of the connection layout; every other field but the label is numeric.
CONNECTION_CATEGORICAL = ("protocol_type", "service", "flag", "land")

CONNECTIONS = FeatureSpec(
    name="connections",
    categorical=CONNECTION_CATEGORICAL,
    numeric=tuple(f for f in CONNECTION_FIELDS if f not in CONNECTION_CATEGORICAL and f != "label"),
    label="label",
    key="conn_id",
    label_first=False,
    strict_assembly=True,
    max_bins=64,
)
