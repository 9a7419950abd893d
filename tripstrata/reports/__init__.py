"""Business reports over the star schema.

Reports pre-aggregate the fact table by foreign key before joining dimensions, which reduces a hot
zone to a few rows and avoids join skew. Only the wide table joins at trip grain.
"""
