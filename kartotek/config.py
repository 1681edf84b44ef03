"""Names and constants shared by the jobs.

The feed and the registry use Norwegian column names; they are gathered here
so that the operators can take them as configuration.
"""

# Table names of the landed inputs.
PARTICIPANT_FEED = "participant_feed"
REGISTRY_UNITS = "registry_units"
REGISTRY_DOCS = "registry_docs"
REGISTRY_CHANGES = "registry_changes"
SEARCH_REQUESTS = "search_requests"

# Participant columns.
IDENTIFIER = "identifier"
NAME = "name"
CREDITNOTE_FLAG = "EHF_CREDITNOTE_2_0"
INVOICE_FLAG = "EHF_INVOICE_2_0"
ORDER_FLAG = "EHF_ORDER_2_0"
FLAG_COLUMNS = (CREDITNOTE_FLAG, INVOICE_FLAG, ORDER_FLAG)
SANITIZED = "sanitized"

# Flag values: 'Nei' (no) marks a candidate, 'Ja' (yes) a capable participant.
FLAG_NO = "Nei"
FLAG_YES = "Ja"
SANITIZED_YES = "yes"
SANITIZED_NO = "no"

# Registry columns.
REGISTRY_KEY = "organisasjonsnummer"
BUSINESS_PREFIX = "forretningsadresse_"
DOC_BUSINESS_PREFIX = "forretningsadresse."
ADDRESS_FIELDS = ("adresse", "postnummer", "poststed", "landkode", "land")
REGISTRY_ADDRESS_COLUMNS = tuple(BUSINESS_PREFIX + f for f in ADDRESS_FIELDS)

# Output column order of the published directory.
DIRECTORY_COLUMNS = (IDENTIFIER, NAME) + ADDRESS_FIELDS

# Search criteria, in the order used when listing them.
SEARCH_CRITERIA = ("postnummer", "name", "adresse", "poststed", "land", "landkode", "identifier")
PATTERN_CRITERIA = ("name", "adresse", "poststed", "land", "landkode")

# Sampling defaults of the batch job: 125 candidates are drawn because about a
# fifth of the registry lookups fail; seeding marks at most 100 participants.
SAMPLE_SIZE = 125
SAMPLE_SEED = 42
SEED_ROWS = 100

# Characters removed when an identifier or postal code is trimmed.
WHITESPACE = " \t\n\r\f\x0b"
