"""Code tables used to standardise the source systems' coded columns.

Each maps an upper-cased, space-trimmed source code to its business label;
anything not listed becomes ``n/a``.
"""

# CRM marital status codes.
MARITAL_STATUS = {"M": "Married", "S": "Single"}

# CRM gender codes.
CRM_GENDER = {"M": "Male", "F": "Female"}

# ERP gender values, which also spell the words out.
ERP_GENDER = {"M": "Male", "MALE": "Male", "F": "Female", "FEMALE": "Female"}

# CRM product line codes.
PRODUCT_LINE = {"R": "Road", "S": "Other Sales", "M": "Mountain", "T": "Touring"}

# ERP country aliases, compared after trimming and upper-casing.
COUNTRY_ALIASES = {"US": "United States", "USA": "United States", "DE": "Germany"}

# Label used for a missing or unknown coded value.
MISSING = "n/a"
