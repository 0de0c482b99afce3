-- same as pareto
