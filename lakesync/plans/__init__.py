"""Multi-step jobs: deployment sync and table migration."""
