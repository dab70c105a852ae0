"""The store's jobs: staging loads, the warehouse build, reports and checks."""
