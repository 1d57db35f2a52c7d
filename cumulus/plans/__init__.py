"""The named datasets: reports over the case feed and audits of its delivery."""
