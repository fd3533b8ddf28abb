"""DataFrame operators: access rules, reports, boards, search, hierarchy,
quality checks, change judging and the approval workflow."""
