"""gigledger: Spark jobs for freelance-marketplace data.

Top-earner reports over payments, projects and freelancers; integrity checks
and validated loads; reproducible synthetic tables; storage layouts that let
reports skip data; and streaming ingestion of incoming payments.
"""
