"""Looking into optimised plans."""


def joins_with(df, column):
    """How many joins have ``column`` among their inputs."""
    def count(node):
        children = [node.children().apply(i) for i in range(node.children().size())]
        names = [c.output().apply(i).name() for c in children for i in range(c.output().size())]
        return (node.nodeName() == "Join" and column in names) + sum(map(count, children))

    return count(df._jdf.queryExecution().optimizedPlan())


def shuffled_columns(df):
    """For each exchange of the physical plan that deals out rows, the columns it moves."""
    found = []

    def walk(node):
        if node.nodeName() == "AdaptiveSparkPlan":
            node = node.initialPlan()
        if node.nodeName() == "Exchange":
            found.append({node.output().apply(i).name() for i in range(node.output().size())})
        for i in range(node.children().size()):
            walk(node.children().apply(i))

    walk(df._jdf.queryExecution().executedPlan())
    return found
