"""Configuration-driven jobs: staging, the mart load, and a restartable refresh that runs both."""
