"""Column names, schemas and constants for the lender's tables.

Column names are lower case. The corresponding JSON keys and feature names are upper case.
"""

from typing import NamedTuple

APPLICANT_ID = "sk_id_curr"
CREDIT_ID = "sk_id_bureau"
LOAN_ID = "sk_id_prev"
LABEL = "target"
PROBABILITY = "probability_of_default"

# Application fields used as model inputs, in the order the model expects.
NUMERIC_FIELDS = (
    "amt_income_total",
    "amt_credit",
    "amt_annuity",
    "days_birth",
    "days_employed",
    "days_id_publish",
    "days_last_phone_change",
    "cnt_children",
    "ext_source_1",
    "ext_source_2",
    "ext_source_3",
)
CATEGORICAL_FIELDS = (
    "code_gender",
    "flag_own_car",
    "flag_own_realty",
    "name_education_type",
)
APPLICATION_FIELDS = NUMERIC_FIELDS + CATEGORICAL_FIELDS

# Sentinel value that the source system writes to days_employed for applicants who are not employed.
NOT_EMPLOYED_SENTINEL = 365243
NOT_EMPLOYED_FLAG = "days_employed_anom"

UNKNOWN_LEVEL = "Unknown"

# Strings treated as null in a CSV extract. XNA is a valid value, not a null marker.
MISSING_MARKERS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "NULL",
    "null",
    "None",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# Feature store columns used by a history model. A request may also supply them.
MODEL_HISTORY_FEATURES = (
    "bureau_count",
    "bureau_active_count",
    "bureau_credit_sum_debt_mean",
    "bureau_credit_day_overdue_max",
    "prev_app_count",
    "prev_app_approved_rate",
    "prev_app_refused_rate",
    "installments_late_rate",
    "cc_utilization_mean",
    "cc_dpd_mean",
)

# Maps each cold-start flag to a count column. The flag is set when that count is present.
HISTORY_FLAGS = {
    "has_bureau_history": "bureau_count",
    "has_previous_application": "prev_app_count",
}


class Table(NamedTuple):
    """An input table definition: its name within a directory, and its required columns with their SQL types."""

    name: str
    columns: dict[str, str]

    @property
    def ddl(self) -> str:
        return ", ".join(
            f"{column} {data_type}" for column, data_type in self.columns.items()
        )


def _columns_of_type(data_type: str, *columns: str) -> dict[str, str]:
    return dict.fromkeys(columns, data_type)


_FIELD_TYPES = _columns_of_type("double", *NUMERIC_FIELDS) | _columns_of_type(
    "string", *CATEGORICAL_FIELDS
)
_LOAN_KEYS = _columns_of_type("bigint", APPLICANT_ID, LOAN_ID)

LABELLED_APPLICATIONS = Table(
    "application_train", {APPLICANT_ID: "bigint", LABEL: "int"} | _FIELD_TYPES
)
UNLABELLED_APPLICATIONS = Table(
    "application_test", {APPLICANT_ID: "bigint"} | _FIELD_TYPES
)

BUREAU = Table(
    "bureau",
    _columns_of_type("bigint", APPLICANT_ID, CREDIT_ID)
    | _columns_of_type("string", "credit_active")
    | _columns_of_type("double", "days_credit", "credit_day_overdue")
    | _columns_of_type(
        "double", "amt_credit_sum", "amt_credit_sum_debt", "amt_credit_sum_overdue"
    ),
)
BUREAU_BALANCE = Table("bureau_balance", {CREDIT_ID: "bigint", "status": "string"})
PREVIOUS_APPLICATIONS = Table(
    "previous_application",
    _LOAN_KEYS
    | _columns_of_type("string", "name_contract_status")
    | _columns_of_type("double", "amt_credit", "amt_annuity", "days_decision"),
)
POS_CASH_BALANCE = Table(
    "pos_cash_balance", _LOAN_KEYS | _columns_of_type("double", "sk_dpd", "sk_dpd_def")
)
PAYMENTS = Table(
    "installments_payments",
    _LOAN_KEYS
    | _columns_of_type(
        "double",
        "days_instalment",
        "days_entry_payment",
        "amt_instalment",
        "amt_payment",
    ),
)
CREDIT_CARD_BALANCE = Table(
    "credit_card_balance",
    _LOAN_KEYS
    | _columns_of_type("double", "amt_balance", "amt_credit_limit_actual", "sk_dpd"),
)

# History tables that have an applicant ID. Monthly bureau balances only have a credit ID.
APPLICANT_HISTORY_TABLES = (
    BUREAU,
    PREVIOUS_APPLICATIONS,
    POS_CASH_BALANCE,
    PAYMENTS,
    CREDIT_CARD_BALANCE,
)
HISTORY_TABLES = (*APPLICANT_HISTORY_TABLES, BUREAU_BALANCE)

REQUESTS = Table(
    "scoring_requests",
    {
        "request_id": "bigint",
        "received_at": "timestamp",
        APPLICANT_ID: "bigint",
        "body": "string",
    },
)
PREDICTION_LOG = Table(
    "prediction_log",
    {
        "log_id": "bigint",
        "logged_at": "timestamp",
        "features_json": "string",
        PROBABILITY: "double",
    },
)
OUTCOMES = Table("log_outcomes", {"log_id": "bigint", LABEL: "int"})
