"""The warehouse models as logical plans: staging, star schema and marts, with their tests."""
