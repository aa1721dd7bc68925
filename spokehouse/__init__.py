"""spokehouse: a Spark-native sales warehouse for CRM and ERP extracts.

Raw extracts land as typed bronze tables, are cleaned into silver tables and
modelled as a gold star schema with surrogate keys. Data-quality checks, KPIs,
rankings, trends, segmentation and customer and product reports run on top,
all as DataFrame operators made of built-in Spark expressions.
"""

__version__ = "0.1.0"
