"""Writers for topic messages and serving tables; every write can be repeated safely."""
