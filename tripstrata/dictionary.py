"""Data dictionary: code lists, validation thresholds and output labels."""

from __future__ import annotations

# Accepted values for each coded column, and the unknown member that all other values map to.
VENDORS, UNKNOWN_VENDOR = (1, 2, 6, 7), -1
RATE_CODES = (1, 2, 3, 4, 5, 6, 99)
UNKNOWN_RATE_CODE = 99
PAYMENT_TYPES = range(0, 7)
UNKNOWN_PAYMENT_TYPE = 5
ZONES, UNKNOWN_ZONE = range(1, 266), 264
VALID_PASSENGER_COUNTS = range(1, 7)
VALID_FLAGS = ("Y", "N")

# Codes with specific business meanings.
METERED_RATE_CODE = 1
AIRPORT_RATE_CODES = (2, 3)
UPFRONT_PAYMENT_TYPE = 0
PAID_PAYMENT_TYPES = (0, 1, 2)
UNKNOWN_ZONE_IDS = (264, 265)

# Inclusive upper bounds for a valid trip.
MAX_DURATION_SECONDS = 86_400
MAX_TOTAL_AMOUNT = 1_000
MAX_DISTANCE_MILES = 500

# Validation status labels: the six rejection reasons in rule order, then duplicate and valid.
OUTSIDE_PERIOD = "PICKUP_FUERA_DEL_PERIODO"
NON_POSITIVE_DURATION = "DURACION_NO_POSITIVA"
DURATION_OVER_24H = "DURACION_MAYOR_24H"
NEGATIVE_TOTAL = "TOTAL_NEGATIVO"
EXTREME_TOTAL = "TOTAL_ATIPICO"
EXTREME_DISTANCE = "DISTANCIA_ATIPICA"
EXACT_DUPLICATE = "DUPLICADO_EXACTO"
VALID = "VALIDO"
REJECTION_REASONS = (
    OUTSIDE_PERIOD,
    NON_POSITIVE_DURATION,
    DURATION_OVER_24H,
    NEGATIVE_TOTAL,
    EXTREME_TOTAL,
    EXTREME_DISTANCE,
)

# Load statuses for a month or a file.
LOADED = "loaded"
SKIPPED = "skipped"
UNPUBLISHED = "unpublished"
REFUSED = "refused"

# Dimension table labels, in Spanish without accents.
UNKNOWN_VENDOR_NAME = "Desconocido (codigo no documentado)"
MONTH_NAMES = (
    "Enero",
    "Febrero",
    "Marzo",
    "Abril",
    "Mayo",
    "Junio",
    "Julio",
    "Agosto",
    "Septiembre",
    "Octubre",
    "Noviembre",
    "Diciembre",
)
DAY_NAMES = ("Lunes", "Martes", "Miercoles", "Jueves", "Viernes", "Sabado", "Domingo")
DAY_PARTS = {
    "Madrugada": range(0, 6),
    "Manana": range(6, 12),
    "Tarde": range(12, 19),
    "Noche": range(19, 24),
}
RUSH_HOURS = range(16, 20)
