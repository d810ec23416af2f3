"""Column names, defaults and labels shared by every job.

Column names and band labels are part of the data format of the sales exports and
of the stored outputs, so they keep their original Spanish spelling.
"""

# Sales-line columns, in the order of the export format.
TS = "FCH_FECHA"
STORE = "COD_FARMACIA_SAP"
REGION = "REGION"
CARD = "COD_NRO_TARJETA"
AGE = "EDAD"
SEX = "SEXO"
UNITS = "CNT_UNIDADES"
GROSS = "MNT_VENTA_BRUTA"
NET = "MNT_VENTA_NETA"
TICKETS = "TICKETS"

SALES_COLUMNS = [TS, STORE, REGION, CARD, AGE, SEX, UNITS, GROSS, NET, TICKETS]

# Spark SQL types of the sales-line columns.
SALES_TYPES = {
    TS: "timestamp_ntz",
    STORE: "string",
    REGION: "string",
    CARD: "string",
    AGE: "double",
    SEX: "string",
    UNITS: "double",
    GROSS: "decimal(20,4)",
    NET: "decimal(20,4)",
    TICKETS: "double",
}

SALES_DDL = ", ".join(f"{c} {SALES_TYPES[c]}" for c in SALES_COLUMNS)

LABEL = "ABANDONO"
RECENCY = "DIAS_DESDE_ULTIMA"
TENURE = "ANTIGUEDAD_CLIENTE"
MODAL_REGION = "REGION_MAS_FRECUENTE"

# The 22 columns of the customer feature table, in stored order.
FEATURE_COLUMNS = [
    CARD,
    "FECHA_PRIMERA_COMPRA",
    "FECHA_ULTIMA_COMPRA",
    "DIAS_CON_COMPRA",
    "TOTAL_UNIDADES",
    "MNT_BRUTO_PROM",
    "MNT_BRUTO_TOT",
    "MNT_NETO_PROM",
    "MNT_NETO_TOT",
    "TOTAL_TICKETS",
    "FARMACIAS_DISTINTAS",
    MODAL_REGION,
    AGE,
    SEX,
    RECENCY,
    TENURE,
    "FRECUENCIA_MENSUAL",
    "TICKET_PROMEDIO",
    "MES_FRECUENTE",
    "DOW_FRECUENTE",
    "VAR_GASTO_90",
    LABEL,
]

# The 21 columns of the latest-profile feature table built from summaries.
SUMMARY_FEATURE_COLUMNS = [c for c in FEATURE_COLUMNS if c != "DIAS_CON_COMPRA"]

# Numeric model inputs, in model-dataset order; nulls become 0.
NUMERIC_INPUTS = [
    AGE,
    "TOTAL_TICKETS",
    "FRECUENCIA_MENSUAL",
    "TICKET_PROMEDIO",
    "MNT_NETO_TOT",
    "MNT_NETO_PROM",
    RECENCY,
    TENURE,
    "FARMACIAS_DISTINTAS",
    "MES_FRECUENTE",
    "DOW_FRECUENTE",
    "VAR_GASTO_90",
]

# Categorical model inputs, one-hot encoded without their first sorted level.
CATEGORICAL_INPUTS = [SEX, MODAL_REGION]

# Risk band labels from lowest to highest, and the default band boundaries.
BANDS = ["Bajo", "Medio", "Alto", "Critico"]
DEFAULT_THRESHOLDS = (0.2, 0.4, 0.6)

DEFAULT_CHURN_DAYS = 90
DEFAULT_TREND_DAYS = 90
DEFAULT_TEST_SIZE = 0.3
DEFAULT_SEED = 42

# Stored output table names.
FEATURES_TABLE = "features_clientes"
DATASET_TABLE = "dataset_modelo"
PREDICTIONS_TABLE = "predicciones_abandono"
IMPORTANCES_TABLE = "importancias_modelo"
METRICS_TABLE = "metricas_modelo"
SHAP_TABLE = "shap_importance"
