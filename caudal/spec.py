"""Column roles of the provider-site registry and a small spec object for other feeds."""

from __future__ import annotations

from dataclasses import dataclass, field

# The 22 columns a feed must carry, in contract order; the odd spellings are the
# field names the registry publishes.
CONTRACT_COLUMNS: tuple[str, ...] = (
    "codigoprestador",
    "nombreprestador",
    "codigohabilitacionsede",
    "nombresede",
    "tipoid",
    "numeroidentificacion",
    "naturalezajuridica",
    "ese",
    "municipio_prestador",
    "departamentoprestadordesc",
    "municipioprestadordesc",
    "direccionprestador",
    "email_prestador",
    "telefonoprestador",
    "municipiosede",
    "departamentodededesc",
    "municipiosededesc",
    "direcci_nsede",
    "email_sede",
    "t_lefonosede",
    "claseprestador",
    "fecha_corte_reps",
)

# Extra fields the feed started to send; they are kept and cleaned like text.
EXTRA_COLUMNS: tuple[str, ...] = ("sede_principal", "horario_sede")

DATA_COLUMNS: tuple[str, ...] = CONTRACT_COLUMNS + EXTRA_COLUMNS

KEY_COLUMN = "codigohabilitacionsede"
# Contact columns: nulls become the text 0, values are never scrubbed.
CONTACT_COLUMNS: tuple[str, ...] = ("email_prestador", "telefonoprestador", "email_sede", "t_lefonosede")
DATE_COLUMN = "fecha_corte_reps"

# Bookkeeping columns that are never data.
RUN_COLUMN = "run_id"
SEQ_COLUMN = "_seq"
PAGE_COLUMN = "page_offset"
META_COLUMNS: tuple[str, ...] = (RUN_COLUMN, SEQ_COLUMN, PAGE_COLUMN)

# Content of a site for change detection: the contract columns but the cut-off date.
CONTENT_COLUMNS: tuple[str, ...] = tuple(c for c in CONTRACT_COLUMNS if c != DATE_COLUMN)


@dataclass(frozen=True)
class SiteSpec:
    """Names the required, key, contact and date columns of a feed.

    ``REGISTRY`` is the preset for the provider-site registry; other feeds with the
    same cleaning rules build their own spec.
    """

    required: tuple[str, ...] = CONTRACT_COLUMNS
    key: str = KEY_COLUMN
    contacts: tuple[str, ...] = CONTACT_COLUMNS
    date: str | None = DATE_COLUMN
    meta: tuple[str, ...] = META_COLUMNS
    extras: tuple[str, ...] = field(default=EXTRA_COLUMNS)

    def data_columns(self, columns) -> list[str]:
        """Columns of a frame that carry data (everything but bookkeeping)."""
        return [c for c in columns if c not in self.meta]

    def text_columns(self, columns) -> list[str]:
        skip = set(self.contacts) | ({self.date} if self.date else set())
        return [c for c in self.data_columns(columns) if c not in skip]

    def ordered_data_columns(self, columns) -> list[str]:
        """Required columns in contract order, then any others in frame order."""
        present = self.data_columns(columns)
        head = [c for c in self.required if c in present]
        return head + [c for c in present if c not in head]


REGISTRY = SiteSpec()


def spec_from_contract(contract_df) -> SiteSpec:
    """Build a spec from a ``column_contract`` table (position, column_name, role).

    The table is a fixed list of a few dozen names, so it is read to the driver.
    """
    rows = sorted(contract_df.select("position", "column_name", "role").collect())
    required = tuple(r.column_name for r in rows)
    keys = [r.column_name for r in rows if r.role == "key"]
    dates = [r.column_name for r in rows if r.role == "date"]
    contacts = tuple(r.column_name for r in rows if r.role == "contact")
    return SiteSpec(
        required=required,
        key=keys[0] if keys else KEY_COLUMN,
        contacts=contacts,
        date=dates[0] if dates else None,
    )
